WITH members AS (
    SELECT snapshot_id, coin_name, member.key AS currency, collector_id, polled_at, CASE
        WHEN member.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN try_cast(member.value AS DOUBLE)
    END AS price
    FROM ${shared/poll_coins}, json_each(quote) member
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, coin_name, member.key ORDER BY member.id DESC) = 1
)
SELECT * FROM members WHERE isfinite(price)
