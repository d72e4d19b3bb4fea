SELECT
    ts,
    coin_name,
    price_usd,
    CASE WHEN ts > cutoff THEN 'full' ELSE 'hourly' END AS tier
FROM (SELECT *, max(ts) OVER () - INTERVAL 168 HOUR AS cutoff FROM price_history)
QUALIFY tier = 'full' OR ts = max(ts) OVER (PARTITION BY coin_name, tier, time_bucket(INTERVAL 1 HOUR, ts))
