-- What coins are clustered by.
SELECT
    coin_name,
    median(abs(ratio - 1)) AS typical_move,
    avg((ratio > 1)::INT) AS up_share,
    avg((ratio = 1)::INT) AS flat_share
FROM ${shared/hourly_ratios}
GROUP BY coin_name
HAVING count(*) >= 24
