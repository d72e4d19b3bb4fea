SELECT
    coin_name,
    lag(ts) OVER along AS gap_start,
    ts AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
    lag(price_usd) OVER along AS price_before,
    price_usd AS price_after
FROM ${shared/usable_prices}
WINDOW along AS (PARTITION BY coin_name ORDER BY ts)
QUALIFY gap_seconds > 3600
