WITH prices AS ${shared/usable_prices},
states AS (
    SELECT *, CASE WHEN change_1h_pct >= 5 THEN 'up' WHEN change_1h_pct <= -5 THEN 'down' END AS direction
    FROM ${shared/changes_of_prices}
)
SELECT coin_name, ts, direction, current_price AS price_usd, change_1h_pct
FROM states
QUALIFY direction IS NOT NULL AND direction IS DISTINCT FROM lag(direction) OVER (PARTITION BY coin_name ORDER BY ts)
