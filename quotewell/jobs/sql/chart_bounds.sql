SELECT
    coin_name,
    count(*) AS n_points,
    min(ts) AS first_ts,
    max(ts) AS last_ts,
    min(price_usd) FILTER (isfinite(price_usd)) AS min_price,
    max(price_usd) FILTER (isfinite(price_usd)) AS max_price
FROM ${history_last_100}
GROUP BY coin_name
