-- All price rows, with NaN and infinite prices as null.
SELECT ts, coin_name, CASE WHEN isfinite(price_usd) THEN price_usd END AS price_usd FROM price_history
