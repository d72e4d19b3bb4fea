SELECT
    snapshot_id,
    collector_id,
    CASE
        WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status >= 400 THEN 'http_error'
        WHEN object_text IS NULL THEN 'unreadable'
        WHEN len(json_keys(object_text)) = 0 THEN 'empty'
        ELSE 'ok'
    END AS outcome,
    coalesce(len(list_distinct(json_keys(object_text))), 0) AS n_received,
    (SELECT count(*) FROM tracked_coins WHERE collector_id = polls.collector_id) AS n_asked
FROM ${shared/polls} polls
