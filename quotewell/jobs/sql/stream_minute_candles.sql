SELECT
    coin_name,
    time_bucket(INTERVAL 1 MINUTE, ts) AS minute_start,
    arg_min(price_usd, ts) AS open_price,
    max(price_usd) AS high_price,
    min(price_usd) AS low_price,
    arg_max(price_usd, ts) AS close_price,
    count(*) AS n_quotes
FROM ${ingest_stream}
WHERE price_usd > 0
GROUP BY ALL
