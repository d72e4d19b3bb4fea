SELECT coin_name, window_start, count(*) AS n_quotes, avg(price_usd) AS mean_price
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM ${shared/usable_prices}
)
GROUP BY ALL
