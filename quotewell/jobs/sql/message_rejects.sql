SELECT DISTINCT
    msg_partition,
    msg_offset,
    ts,
    CASE
        WHEN coin_name IS NULL THEN 'bad_key'
        WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'no_value'
        WHEN object_text IS NULL THEN 'malformed'
        WHEN usd IS NULL THEN 'no_price'
        WHEN NOT isfinite(usd) THEN 'not_finite'
    END AS reason,
    octet_length(msg_value) AS value_bytes
FROM ${shared/parsed_messages}
WHERE reason IS NOT NULL
