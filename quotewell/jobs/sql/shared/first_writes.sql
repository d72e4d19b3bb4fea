SELECT ts, coin_name, price_usd
FROM ${shared/final_attempts}
WHERE isfinite(price_usd)
QUALIFY row_number() OVER (PARTITION BY ts, coin_name ORDER BY batch_id, price_usd) = 1
