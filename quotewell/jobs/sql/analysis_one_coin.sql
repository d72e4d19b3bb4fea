SELECT
    coin_name,
    latest_ts IS NOT NULL AS found,
    CASE WHEN found THEN current_price ELSE 0 END AS current_price,
    change_1h_pct, change_24h_pct, change_7d_pct
FROM (SELECT 'quorlith' AS coin_name)
LEFT JOIN ${analysis_all_coins} USING (coin_name)
