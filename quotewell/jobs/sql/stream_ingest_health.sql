SELECT
    msg_partition,
    time_bucket(INTERVAL 10 MINUTE, ts) AS window_start,
    count(*) AS n_delivered,
    count(DISTINCT msg_offset) AS n_records,
    count(DISTINCT msg_offset) FILTER (coin_name IS NULL OR usd IS NULL OR NOT isfinite(usd)) AS n_rejected
FROM ${shared/parsed_messages}
GROUP BY ALL
