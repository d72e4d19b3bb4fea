SELECT
    collector_id,
    string_agg(coin_name, ',' ORDER BY list_pos) AS ids_text,
    count(*) AS n_ids,
    count(DISTINCT coin_name) AS n_distinct
FROM tracked_coins
GROUP BY collector_id
