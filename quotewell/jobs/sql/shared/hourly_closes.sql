SELECT coin_name, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, arg_max(price_usd, ts) AS close_price
FROM ${shared/usable_prices}
GROUP BY ALL
