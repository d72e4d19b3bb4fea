SELECT
    batch_start,
    (count(*) FILTER (is_valid) OVER (batch ORDER BY msg_partition, msg_offset))::INT AS row_no,
    ts,
    coin_name,
    price_usd,
    count(*) OVER batch AS n_records,
    count(*) FILTER (NOT is_valid) OVER batch AS n_rejected,
    min(ts) FILTER (is_valid) OVER batch AS first_ts,
    max(ts) FILTER (is_valid) OVER batch AS last_ts
FROM (SELECT *, time_bucket(INTERVAL 6 HOUR, arrived_at) AS batch_start FROM ${shared/arrivals})
WINDOW batch AS (PARTITION BY batch_start)
QUALIFY is_valid AND row_no <= 20
