WITH calls AS (
    SELECT *, CASE
        WHEN limit_text IS NULL THEN 100
        WHEN regexp_full_match(limit_text, '[0-9]{1,9}') THEN limit_text::INT
    END AS wanted
    FROM api_requests
    WHERE endpoint = 'history'
),
points AS (
    SELECT request_id, ts, price_usd
    FROM calls
    JOIN price_history ON price_history.coin_name = calls.coin_name AND ts <= requested_at
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ts DESC) <= wanted
)
SELECT
    request_id,
    count(ts) OVER (PARTITION BY request_id ORDER BY ts)::INT AS point_no,
    CASE WHEN wanted IS NULL THEN 'rejected' WHEN ts IS NULL THEN 'empty' ELSE 'ok' END AS status,
    ts,
    price_usd
FROM calls
LEFT JOIN points USING (request_id)
