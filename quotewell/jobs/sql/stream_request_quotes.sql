SELECT
    request_id,
    calls.coin_name,
    min(ts) AS next_ts,
    arg_min(price_usd, ts) AS next_price,
    (epoch_us(min(ts)) - epoch_us(requested_at)) / 1e6 AS wait_seconds
FROM (SELECT * FROM api_requests WHERE endpoint = 'analysis') calls
LEFT JOIN (SELECT * FROM price_history WHERE isfinite(price_usd)) quotes
    ON quotes.coin_name = calls.coin_name AND ts > requested_at AND ts <= requested_at + INTERVAL 10 MINUTE
GROUP BY request_id, calls.coin_name, requested_at
