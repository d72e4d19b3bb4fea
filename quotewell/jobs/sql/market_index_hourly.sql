SELECT
    hour_start,
    count(*) AS n_coins,
    count(*) FILTER (ratio > 1) AS n_up,
    count(*) FILTER (ratio < 1) AS n_down,
    median(ratio) AS median_ratio,
    100 * product(median(ratio)) OVER (ORDER BY hour_start) AS index_level
FROM ${shared/hourly_ratios}
GROUP BY hour_start
