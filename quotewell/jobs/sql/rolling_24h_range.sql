SELECT
    coin_name,
    ts,
    price_usd,
    max(price_usd) OVER recent AS high_24h,
    min(price_usd) OVER recent AS low_24h,
    count(*) OVER recent AS n_quotes
FROM ${shared/usable_prices}
WINDOW recent AS (PARTITION BY coin_name ORDER BY ts RANGE INTERVAL 24 HOUR PRECEDING)
