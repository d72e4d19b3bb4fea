WITH holds AS (
    SELECT coin_name, price_usd, ts AS held_from, lead(ts) OVER (PARTITION BY coin_name ORDER BY ts) AS held_to
    FROM ${shared/usable_prices}
),
pieces AS (
    SELECT *, epoch_us(least(held_to, midnight + INTERVAL 24 HOUR)) - epoch_us(greatest(held_from, midnight)) AS held_us
    FROM (
        SELECT *, unnest(range(time_bucket(INTERVAL 24 HOUR, held_from), held_to, INTERVAL 24 HOUR)) AS midnight
        FROM holds
    )
)
SELECT
    coin_name,
    timezone('UTC', midnight)::DATE AS price_date,
    sum(held_us) / 1e6 AS covered_seconds,
    sum(held_us * price_usd) / sum(held_us) AS mean_price
FROM pieces
GROUP BY ALL
