SELECT ts, coin_name, price_usd
FROM ${message_decode}
QUALIFY row_number() OVER (PARTITION BY ts, coin_name ORDER BY msg_partition, msg_offset) = 1
