SELECT
    request_id,
    calls.coin_name,
    seen.ts IS NOT NULL AS found,
    CASE WHEN found THEN current_price ELSE 0 END AS current_price,
    change_1h_pct, change_24h_pct, change_7d_pct
FROM (SELECT * FROM api_requests WHERE endpoint = 'analysis') calls
ASOF LEFT JOIN ${trailing_changes} seen ON seen.coin_name = calls.coin_name AND seen.ts <= requested_at
