WITH arrivals AS (SELECT *, arrived_at::DATE AS arrived_on FROM ${shared/arrivals}),
days AS (SELECT DISTINCT arrived_on AS arrival_date FROM arrivals),
known AS (
    SELECT arrival_date, ts, coin_name, CASE WHEN isfinite(price_usd) THEN price_usd END AS price
    FROM (
        SELECT arrival_date, ts, coin_name, price_usd FROM days, price_history
        UNION ALL BY NAME
        SELECT * FROM days JOIN arrivals ON is_valid AND arrived_on <= arrival_date
    )
    QUALIFY row_number() OVER (
        PARTITION BY arrival_date, ts, coin_name ORDER BY msg_partition NULLS FIRST, msg_offset
    ) = 1
),
newest AS (
    SELECT arrival_date, coin_name, count(*) AS n_rows, max(ts) AS latest_ts, arg_max_null(price, ts) AS current_price
    FROM known
    GROUP BY ALL
),
anchored AS (
    SELECT
        newest.*,
        arg_max_null(price, ts) FILTER (ts <= latest_ts - INTERVAL 1 HOUR) AS h,
        arg_max_null(price, ts) FILTER (ts <= latest_ts - INTERVAL 24 HOUR) AS d,
        arg_max_null(price, ts) FILTER (ts <= latest_ts - INTERVAL 168 HOUR) AS w
    FROM newest
    JOIN known USING (arrival_date, coin_name)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (h, d, w),
    (current_price - h) / nullif(h, 0) * 100 AS change_1h_pct,
    (current_price - d) / nullif(d, 0) * 100 AS change_24h_pct,
    (current_price - w) / nullif(w, 0) * 100 AS change_7d_pct
FROM anchored
