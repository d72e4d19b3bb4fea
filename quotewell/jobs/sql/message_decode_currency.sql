SELECT ts, coin_name, 'eur' AS currency, eur AS price
FROM ${shared/parsed_messages}
WHERE coin_name IS NOT NULL AND isfinite(eur)
QUALIFY row_number() OVER (PARTITION BY ts, coin_name ORDER BY msg_partition, msg_offset) = 1
