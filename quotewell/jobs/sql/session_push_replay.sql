SELECT
    session_id,
    pushed_at,
    seen.ts IS NOT NULL AS found,
    CASE WHEN found THEN current_price ELSE 0 END AS current_price,
    change_1h_pct, change_24h_pct, change_7d_pct
FROM ${shared/session_pushes} pushes
ASOF LEFT JOIN ${trailing_changes} seen ON seen.coin_name = pushes.coin_name AND seen.ts <= pushed_at
