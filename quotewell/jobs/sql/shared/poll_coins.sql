SELECT
    snapshot_id,
    collector_id,
    polled_at,
    coin.key AS coin_name,
    CASE WHEN coin.type = 'OBJECT' THEN coin.value END AS quote
FROM ${shared/polls}, json_each(object_text) coin
QUALIFY row_number() OVER (PARTITION BY snapshot_id, coin.key ORDER BY coin.id DESC) = 1
