SELECT msg_partition, msg_offset, ts, coin_name, usd AS price_usd
FROM ${shared/parsed_messages}
WHERE coin_name IS NOT NULL AND isfinite(usd)
