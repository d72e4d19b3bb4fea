WITH spans AS (
    SELECT
        coin_name,
        epoch_us(opened_at) AS opened,
        epoch_us(coalesce(closed_at, (SELECT max(ts) FROM price_history))) AS ended
    FROM live_sessions
    WHERE opened <= ended
),
events AS (
    SELECT 'push' AS kind, coin_name, unnest(range(opened, ended + 1, 10000000)) AS instant FROM spans
    UNION ALL
    SELECT 'call', CASE WHEN endpoint = 'analysis' THEN coin_name END, epoch_us(requested_at) FROM api_requests
),
counts AS (
    SELECT
        instant // 3600000000 AS hour_no,
        count(*) FILTER (kind = 'call') AS n_calls,
        count(*) FILTER (kind = 'push') AS n_pushes,
        count(DISTINCT (coin_name, instant // 10000000)) FILTER (coin_name IS NOT NULL) AS n_shared_analyses
    FROM events
    GROUP BY hour_no
),
-- The number of open sessions is greatest at an opening or at the start of the hour.
moments AS (
    SELECT DISTINCT greatest(opened, unnest(range(opened - opened % 3600000000, ended + 1, 3600000000))) AS instant
    FROM spans
),
peaks AS (
    SELECT instant // 3600000000 AS hour_no, max(n_open) AS peak_sessions
    FROM (
        SELECT instant, count(*) AS n_open FROM moments JOIN spans ON instant BETWEEN opened AND ended GROUP BY instant
    )
    GROUP BY hour_no
)
SELECT
    to_timestamp(hour_no * 3600) AS hour_start,
    coalesce(n_calls, 0) AS n_calls,
    coalesce(n_pushes, 0) AS n_pushes,
    coalesce(peak_sessions, 0) AS peak_sessions,
    coalesce(n_shared_analyses, 0) AS n_shared_analyses
FROM counts
FULL JOIN peaks USING (hour_no)
