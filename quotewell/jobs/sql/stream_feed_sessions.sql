WITH marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY coin_name ORDER BY ts) + INTERVAL 30 MINUTE, true) AS opens
    FROM ${ingest_stream}
)
SELECT coin_name, first_ts, max(ts) AS last_ts, count(*) AS n_quotes
FROM (SELECT *, max(ts) FILTER (opens) OVER (PARTITION BY coin_name ORDER BY ts) AS first_ts FROM marked)
GROUP BY ALL
