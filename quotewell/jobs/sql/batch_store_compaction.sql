WITH stored AS (
    SELECT
        timezone('UTC', ts)::DATE AS price_date,
        coin_name,
        count(DISTINCT batch_id) AS n_batches,
        count(*) AS n_rows_before
    FROM ${shared/final_attempts}
    GROUP BY ALL
),
compacted AS (
    SELECT timezone('UTC', ts)::DATE AS price_date, coin_name, count(*) AS n_rows, arg_max(price_usd, ts) AS last_price
    FROM ${shared/first_writes}
    GROUP BY ALL
)
SELECT stored.*, coalesce(n_rows, 0) AS n_rows_after, last_price
FROM stored
LEFT JOIN compacted USING (price_date, coin_name)
