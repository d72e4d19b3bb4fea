WITH prices AS ${ingest_into_history}
SELECT * RENAME (ts AS latest_ts)
FROM ${shared/changes_of_prices}
QUALIFY ts = max(ts) OVER (PARTITION BY coin_name)
