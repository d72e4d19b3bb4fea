WITH starts AS (
    SELECT msg_partition, min(msg_offset) AS start_offset
    FROM price_messages
    WHERE ts > (SELECT max(ts) - INTERVAL 24 HOUR FROM price_messages)
    GROUP BY msg_partition
)
SELECT ts, coin_name, price_usd
FROM ${message_decode}
JOIN starts USING (msg_partition)
WHERE msg_offset >= start_offset
QUALIFY row_number() OVER (PARTITION BY ts, coin_name ORDER BY msg_partition, msg_offset) = 1
