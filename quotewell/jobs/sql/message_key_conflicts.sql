SELECT
    ts,
    coin_name,
    count(*) AS n_messages,
    count(DISTINCT price_usd) AS n_prices,
    first(price_usd ORDER BY msg_partition, msg_offset) AS kept_price,
    min(price_usd) AS min_price,
    max(price_usd) AS max_price
FROM (SELECT DISTINCT * FROM ${message_decode})
GROUP BY ts, coin_name
HAVING n_messages > 1
