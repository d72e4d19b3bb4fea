SELECT
    batch_id,
    attempt,
    count(*) AS n_rows,
    count(DISTINCT coin_name) AS n_coins,
    count(*) - count(DISTINCT (ts, coin_name)) AS n_repeats,
    count(*) FILTER (NOT isfinite(price_usd)) AS n_not_finite,
    min(ts) AS first_ts,
    max(ts) AS last_ts,
    attempt = max(attempt) OVER (PARTITION BY batch_id) AS is_final
FROM sink_batches
GROUP BY batch_id, attempt
