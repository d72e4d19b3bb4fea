WITH numbered AS (SELECT *, row_number() OVER (ORDER BY ts DESC, coin_name) AS place FROM price_history),
wanted AS (
    SELECT request_id, first_place, unnest(range(1, 11))::INT AS row_no
    FROM (SELECT * FROM api_requests WHERE endpoint = 'latest')
    ASOF JOIN (SELECT ts, min(place) AS first_place FROM numbered GROUP BY ts) ON ts <= requested_at
)
SELECT request_id, row_no, ts, coin_name, price_usd
FROM wanted
JOIN numbered ON place = first_place + row_no - 1
