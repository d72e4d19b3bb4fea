SELECT
    coin_name,
    current_price,
    max(change_1h_pct) FILTER (horizon = '1h') AS change_1h_pct,
    max(change_24h_pct) FILTER (horizon = '24h') AS change_24h_pct,
    max(change_7d_pct) FILTER (horizon = '7d') AS change_7d_pct
FROM ${analysis_all_coins}
LEFT JOIN (SELECT * FROM ${anchors_long} WHERE age_seconds <= 3600) USING (coin_name)
GROUP BY coin_name, current_price
