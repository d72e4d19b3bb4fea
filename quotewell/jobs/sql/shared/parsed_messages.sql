-- Each record with its key as text, the JSON object that starts its value, and that object's numbers.
WITH texts AS (
    SELECT *, try(decode(msg_key)) AS coin_name, try(decode(msg_value)) AS value_text FROM price_messages
),
objects AS (
    SELECT value_text, min(prefix) AS object_text
    FROM (
        SELECT value_text, array_to_string(parts[:unnest(range(1, len(parts)))], '}') || '}' AS prefix
        FROM (SELECT DISTINCT value_text, string_split(value_text, '}') AS parts FROM texts)
    )
    WHERE json_valid(prefix)
    GROUP BY value_text
),
members AS (
    SELECT value_text, member.key, CASE
        WHEN member.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN coalesce(try_cast(member.value AS DOUBLE), 'inf')
    END AS number
    FROM objects, json_each(object_text) member
    QUALIFY row_number() OVER (PARTITION BY value_text, member.key ORDER BY member.id DESC) = 1
)
SELECT texts.*, object_text, usd.number AS usd, eur.number AS eur
FROM texts
LEFT JOIN objects USING (value_text)
LEFT JOIN members usd ON usd.value_text = texts.value_text AND usd.key = 'usd'
LEFT JOIN members eur ON eur.value_text = texts.value_text AND eur.key = 'eur'
