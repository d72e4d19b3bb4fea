WITH ratios AS ${shared/hourly_ratios}
SELECT
    y.coin_name,
    count(x.ratio) AS n_pairs,
    regr_slope(y.ratio, x.ratio) AS slope,
    regr_intercept(y.ratio, x.ratio) AS intercept,
    intercept + slope * arg_max(y.ratio, y.hour_start) AS next_ratio
FROM ratios y
LEFT JOIN ratios x ON x.coin_name = y.coin_name AND x.hour_start = y.hour_start - INTERVAL 1 HOUR
GROUP BY y.coin_name
HAVING n_pairs >= 24 AND min(x.ratio) < max(x.ratio)
