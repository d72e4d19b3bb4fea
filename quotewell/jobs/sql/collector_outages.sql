WITH judged AS (SELECT *, coalesce(len(json_keys(object_text)), 0) > 0 AS succeeded FROM ${shared/polls}),
numbered AS (
    SELECT
        *,
        row_number() OVER along AS place,
        count(*) FILTER (succeeded) OVER along AS run,
        lead(polled_at) OVER along AS next_at
    FROM judged
    WINDOW along AS (PARTITION BY collector_id ORDER BY polled_at, snapshot_id)
)
SELECT
    arg_min(snapshot_id, place) AS first_snapshot_id,
    collector_id,
    min(polled_at) AS started_at,
    count(*) AS n_polls,
    count(*) FILTER (http_status = 429) AS n_rate_limited,
    arg_max_null(next_at, place) AS recovered_at
FROM numbered
WHERE NOT succeeded
GROUP BY collector_id, run
