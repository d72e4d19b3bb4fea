WITH surrounded AS (
    SELECT *, list_sort(list(price_usd) OVER (
        PARTITION BY coin_name ORDER BY ts ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING
    )) AS near
    FROM ${shared/usable_prices}
)
SELECT coin_name, ts, price_usd, near[(len(near) + 1) // 2] AS median_price
FROM surrounded
WHERE len(near) >= 5 AND (price_usd > 1.5 * median_price OR median_price > 1.5 * price_usd)
