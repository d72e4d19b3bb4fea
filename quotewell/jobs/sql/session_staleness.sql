SELECT
    session_id,
    pushes.coin_name,
    count(*) AS n_pushes,
    count(DISTINCT ts) AS n_prices_shown,
    avg(epoch_us(pushed_at) - epoch_us(ts)) / 1e6 AS mean_age_seconds,
    max(epoch_us(pushed_at) - epoch_us(ts)) / 1e6 AS max_age_seconds
FROM ${shared/session_pushes} pushes
ASOF LEFT JOIN price_history ON price_history.coin_name = pushes.coin_name AND ts <= pushed_at
GROUP BY ALL
