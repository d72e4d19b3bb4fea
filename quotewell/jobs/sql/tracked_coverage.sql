WITH mentions AS (
    SELECT collector_id, coin_name, 'listed' AS kind FROM tracked_coins
    UNION ALL
    SELECT collector_id, coin_name, 'returned' FROM ${shared/poll_coins}
    UNION ALL
    SELECT collector_id, coin_name, 'priced' FROM ${snapshot_quotes} WHERE currency = 'usd'
)
SELECT
    collector_id,
    coin_name,
    bool_or(kind = 'listed') AS is_listed,
    coalesce(max(n_good), 0) AS n_polls,
    count(*) FILTER (kind = 'returned') AS n_returned,
    count(*) FILTER (kind = 'priced') AS n_priced
FROM mentions
LEFT JOIN (SELECT collector_id, count(object_text) AS n_good FROM ${shared/polls} GROUP BY ALL) USING (collector_id)
GROUP BY collector_id, coin_name
