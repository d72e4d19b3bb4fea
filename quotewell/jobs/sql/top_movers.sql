WITH prices AS ${shared/usable_prices},
live AS (
    SELECT *
    FROM ${shared/changes_of_prices}
    QUALIFY ts = max(ts) OVER (PARTITION BY coin_name) AND ts >= max(ts) OVER () - INTERVAL 1 HOUR
),
changes AS (
    SELECT
        coin_name,
        unnest(['1h', '24h', '7d']) AS horizon,
        unnest([change_1h_pct, change_24h_pct, change_7d_pct]) AS change_pct
    FROM live
)
SELECT
    horizon,
    CASE WHEN change_pct > 0 THEN 'gainer' ELSE 'loser' END AS side,
    row_number() OVER (PARTITION BY horizon, change_pct > 0 ORDER BY abs(change_pct) DESC, coin_name)::INT AS place,
    coin_name,
    change_pct
FROM changes
WHERE change_pct != 0
QUALIFY place <= 10
