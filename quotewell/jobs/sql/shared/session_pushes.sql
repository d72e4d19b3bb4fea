SELECT session_id, coin_name, viewer_zone, unnest(generate_series(
    opened_at, coalesce(closed_at, (SELECT max(ts) FROM price_history)), INTERVAL 10 SECOND
)) AS pushed_at
FROM live_sessions
