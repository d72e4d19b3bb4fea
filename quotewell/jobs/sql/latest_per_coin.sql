SELECT
    coin_name,
    ts AS latest_ts,
    price_usd,
    (epoch_us(max(ts) OVER ()) - epoch_us(ts)) / 1e6 AS behind_seconds,
    behind_seconds > 3600 AS is_stale
FROM price_history
QUALIFY ts = max(ts) OVER (PARTITION BY coin_name)
