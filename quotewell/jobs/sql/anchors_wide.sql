SELECT
    coin_name,
    current_price,
    max(anchor_price) FILTER (horizon = '1h') AS price_1h,
    max(anchor_price) FILTER (horizon = '24h') AS price_24h,
    max(anchor_price) FILTER (horizon = '7d') AS price_7d
FROM (SELECT coin_name, arg_max_null(price_usd, ts) AS current_price FROM ${shared/known_prices} GROUP BY coin_name)
LEFT JOIN ${anchors_long} USING (coin_name)
GROUP BY ALL
