SELECT
    ts,
    coin_name,
    CASE
        WHEN stored.ts IS NULL THEN 'not_stored'
        WHEN logged.ts IS NULL THEN 'not_in_log'
        WHEN stored.price_usd IS DISTINCT FROM logged.price_usd THEN 'price_differs'
    END AS finding,
    logged.price_usd AS log_price,
    stored.price_usd AS stored_price
FROM ${ingest_stream} logged
FULL JOIN price_history stored USING (ts, coin_name)
WHERE finding IS NOT NULL
    AND ts BETWEEN (SELECT min(ts) FROM price_messages) AND (SELECT max(ts) FROM price_history)
