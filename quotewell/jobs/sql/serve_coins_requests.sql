WITH debuts AS (SELECT coin_name AS name, min(ts) AS debut FROM price_history GROUP BY coin_name),
calls AS (
    SELECT *, first(request_id) OVER (PARTITION BY n_coins ORDER BY requested_at, request_id) AS same_as
    FROM (
        SELECT request_id, requested_at, (SELECT count(*) FROM debuts WHERE debut <= requested_at) AS n_coins
        FROM api_requests
        WHERE endpoint = 'coins'
    )
)
SELECT
    request_id,
    count(name) OVER (PARTITION BY request_id ORDER BY name) AS list_no,
    same_as,
    n_coins,
    name AS coin_name
FROM calls
LEFT JOIN debuts ON request_id = same_as AND debut <= requested_at
