-- Each record once, with the greatest time in its partition up to its own offset.
SELECT *, max(ts) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS arrived_at
FROM (
    SELECT DISTINCT
        msg_partition, msg_offset, ts, coin_name, usd AS price_usd,
        coalesce(coin_name IS NOT NULL AND isfinite(usd), false) AS is_valid
    FROM ${shared/parsed_messages}
)
