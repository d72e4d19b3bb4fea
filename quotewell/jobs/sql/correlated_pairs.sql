WITH changes AS (SELECT coin_name, hour_start, ratio - 1 AS change FROM ${shared/hourly_ratios})
SELECT a.coin_name AS coin_a, b.coin_name AS coin_b, count(*) AS n_hours, corr(a.change, b.change) AS correlation
FROM changes a
JOIN changes b ON a.hour_start = b.hour_start AND a.coin_name < b.coin_name
GROUP BY coin_a, coin_b
HAVING n_hours >= 48 AND correlation >= 0.8 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change)
