WITH marked AS (
    SELECT *, price_usd IS DISTINCT FROM lag(price_usd) OVER (PARTITION BY coin_name ORDER BY ts) AS opens
    FROM price_history
    WHERE isfinite(price_usd)
),
assigned AS (SELECT *, max(ts) FILTER (opens) OVER (PARTITION BY coin_name ORDER BY ts) AS valid_from FROM marked)
SELECT
    coin_name,
    valid_from,
    lead(valid_from) OVER (PARTITION BY coin_name ORDER BY valid_from) AS valid_to,
    max(ts) AS last_seen,
    min(price_usd) AS price_usd,
    count(*) AS n_rows
FROM assigned
GROUP BY coin_name, valid_from
