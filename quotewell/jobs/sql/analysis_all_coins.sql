SELECT * RENAME (ts AS latest_ts)
FROM ${trailing_changes}
QUALIFY ts = max(ts) OVER (PARTITION BY coin_name)
