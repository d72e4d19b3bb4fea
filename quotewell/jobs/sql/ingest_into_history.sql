SELECT ts, coin_name, price_usd, 'stored' AS origin FROM price_history
UNION ALL
SELECT ts, coin_name, price_usd, 'ingested' FROM ${ingest_stream} ANTI JOIN price_history USING (ts, coin_name)
