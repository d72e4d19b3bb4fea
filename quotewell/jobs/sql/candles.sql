SELECT
    coin_name,
    resolution,
    time_bucket(to_minutes(n_minutes), ts) AS period_start,
    arg_min(price_usd, ts) AS open_price,
    max(price_usd) AS high_price,
    min(price_usd) AS low_price,
    arg_max(price_usd, ts) AS close_price,
    count(*) AS n_quotes
FROM (
    SELECT *, unnest(['5m', '1h', '1d']) AS resolution, unnest([5, 60, 1440]) AS n_minutes
    FROM ${shared/usable_prices}
)
GROUP BY ALL
