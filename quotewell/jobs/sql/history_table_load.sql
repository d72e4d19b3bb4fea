SELECT
    timezone('UTC', ts)::DATE AS price_date,
    coin_name,
    count(*) AS n_rows,
    count(*) - count(price_usd) AS n_null_prices,
    min(ts) AS first_ts,
    max(ts) AS last_ts
FROM price_history
GROUP BY ALL
