SELECT
    msg_partition,
    lag(msg_offset) OVER along + 1 AS first_missing,
    msg_offset - 1 AS last_missing,
    last_missing - first_missing + 1 AS n_missing,
    lag(ts) OVER along AS ts_before,
    ts AS ts_after
FROM (SELECT DISTINCT msg_partition, msg_offset, ts FROM price_messages)
WINDOW along AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY n_missing > 0
