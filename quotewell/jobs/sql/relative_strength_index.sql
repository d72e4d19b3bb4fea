-- The smoothing unrolled: each move so far, weighted by the number of steps since it entered.
WITH moves AS (
    SELECT *, row_number() OVER along - 1 AS move_no, close_price - lag(close_price) OVER along AS change
    FROM ${shared/hourly_closes}
    WINDOW along AS (PARTITION BY coin_name ORDER BY hour_start)
),
weighted AS (
    SELECT
        this.coin_name,
        this.hour_start,
        this.close_price,
        past.change * pow(13 / 14, this.move_no - greatest(past.move_no, 14)) AS share
    FROM moves this
    JOIN moves past ON past.coin_name = this.coin_name AND past.move_no BETWEEN 1 AND this.move_no
    WHERE this.move_no >= 14
)
SELECT coin_name, hour_start, close_price, 100 * sum(greatest(share, 0)) / nullif(sum(abs(share)), 0) AS rsi
FROM weighted
GROUP BY ALL
