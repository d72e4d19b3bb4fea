WITH means AS (
    SELECT
        coin_name,
        hour_start,
        avg(close_price) OVER (along ROWS 5 PRECEDING) AS fast_mean,
        avg(close_price) OVER (along ROWS 23 PRECEDING) AS slow_mean,
        CASE
            WHEN fast_mean / slow_mean > 1.000001 THEN 'up'
            WHEN fast_mean / slow_mean < 0.999999 THEN 'down'
        END AS direction
    FROM ${shared/hourly_closes}
    WINDOW along AS (PARTITION BY coin_name ORDER BY hour_start)
    QUALIFY row_number() OVER along >= 24
)
SELECT coin_name, hour_start, direction, fast_mean, slow_mean
FROM means
WHERE direction IS NOT NULL
QUALIFY direction != lag(direction) OVER (PARTITION BY coin_name ORDER BY hour_start)
