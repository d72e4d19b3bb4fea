WITH records AS (
    SELECT
        msg_partition,
        (epoch_us(max(ts) OVER (PARTITION BY msg_partition ORDER BY msg_offset)) - epoch_us(ts)) / 1e6 AS late
    FROM (SELECT DISTINCT msg_partition, msg_offset, ts FROM price_messages)
)
SELECT
    msg_partition,
    count(*) AS n_messages,
    count(*) FILTER (late > 0) AS n_late,
    count(*) FILTER (late > 10) AS n_over_10s,
    count(*) FILTER (late > 3600) AS n_over_1h,
    max(late) AS max_late_seconds
FROM records
GROUP BY msg_partition
