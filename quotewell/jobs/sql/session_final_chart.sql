WITH known AS ${shared/known_prices},
points AS (
    SELECT session_id, viewer_zone, 'history' AS origin, ts, price_usd
    FROM live_sessions
    JOIN known ON known.coin_name = live_sessions.coin_name AND ts <= opened_at
    UNION ALL
    SELECT session_id, viewer_zone, 'push', pushed_at, CASE WHEN ts IS NULL THEN 0 ELSE price_usd END
    FROM ${shared/session_pushes} pushes
    ASOF LEFT JOIN known ON known.coin_name = pushes.coin_name AND ts <= pushed_at
),
kept AS (
    SELECT * FROM points QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY origin DESC, ts DESC) <= 100
)
SELECT
    session_id,
    row_number() OVER (PARTITION BY session_id ORDER BY origin, ts)::INT AS point_no,
    origin,
    ts,
    price_usd,
    strftime(timezone(coalesce(zones.name, 'UTC'), ts), '%H:%M') AS clock_label
FROM kept
LEFT JOIN pg_timezone_names() zones ON zones.name = viewer_zone
