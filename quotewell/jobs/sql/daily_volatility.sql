WITH moves AS (
    SELECT *, ln(price_usd / lag(price_usd) OVER (PARTITION BY coin_name ORDER BY ts)) AS log_move
    FROM ${shared/usable_prices}
)
SELECT
    coin_name,
    timezone('UTC', ts)::DATE AS price_date,
    count(*) AS n_moves,
    sqrt(sum(log_move * log_move)) AS volatility,
    max(abs(log_move)) AS largest_move
FROM moves
WHERE log_move IS NOT NULL
GROUP BY ALL
