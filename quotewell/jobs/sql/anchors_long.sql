WITH targets AS (
    SELECT
        coin_name,
        unnest(['1h', '24h', '7d']) AS horizon,
        latest_ts - to_hours(unnest([1, 24, 168])) AS target_ts
    FROM (SELECT coin_name, max(ts) AS latest_ts FROM price_history GROUP BY coin_name)
)
SELECT
    targets.*,
    ts AS anchor_ts,
    price_usd AS anchor_price,
    (epoch_us(target_ts) - epoch_us(ts)) / 1e6 AS age_seconds
FROM targets
ASOF JOIN ${shared/known_prices} anchor ON anchor.coin_name = targets.coin_name AND anchor.ts <= target_ts
