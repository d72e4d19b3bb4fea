WITH RECURSIVE links AS (
    SELECT unnest([coin_a, coin_b]) AS coin_name, unnest([coin_b, coin_a]) AS partner FROM ${correlated_pairs}
),
reached(coin_name, member) AS (
    SELECT DISTINCT coin_name, coin_name FROM ${shared/usable_prices}
    UNION
    SELECT reached.coin_name, partner FROM reached JOIN links ON links.coin_name = member
)
SELECT coin_name, min(member) AS group_name, count(*) AS group_size FROM reached GROUP BY coin_name
