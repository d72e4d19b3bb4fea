WITH ticks AS (
    SELECT
        coin_name,
        unnest(generate_series(time_bucket(INTERVAL 1 HOUR, min(ts)), max(ts), INTERVAL 1 HOUR)) AS tick_ts
    FROM price_history
    GROUP BY coin_name
)
SELECT ticks.*, ts AS price_ts, current_price, change_1h_pct, change_24h_pct, change_7d_pct
FROM ticks
ASOF LEFT JOIN ${trailing_changes} seen ON seen.coin_name = ticks.coin_name AND seen.ts <= tick_ts
