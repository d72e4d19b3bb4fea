SELECT
    coin_name,
    timezone('UTC', ts)::DATE AS price_date,
    count(*) AS n_rows,
    count(*) FILTER (price_usd IS NULL) AS n_null,
    count(*) FILTER (NOT isfinite(price_usd)) AS n_not_finite,
    count(*) FILTER (isfinite(price_usd) AND price_usd <= 0) AS n_not_positive,
    count(*) FILTER (isfinite(price_usd) AND price_usd > 0) AS n_usable,
    count(DISTINCT time_bucket(INTERVAL 10 SECOND, ts))
        FILTER (isfinite(price_usd) AND price_usd > 0) / 8640 AS coverage
FROM price_history
GROUP BY ALL
