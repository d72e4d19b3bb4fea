WITH points AS (
    SELECT ts, coin_name, price_usd, false AS is_new FROM price_history
    UNION ALL
    SELECT ts, coin_name, price_usd, true
    FROM ${shared/first_writes}
    LEFT JOIN (SELECT coin_name, max(ts) AS end_ts FROM price_history GROUP BY coin_name) USING (coin_name)
    WHERE end_ts IS NULL OR ts > end_ts
)
SELECT coin_name, row_number() OVER (PARTITION BY coin_name ORDER BY ts)::INT AS point_no, ts, price_usd, is_new
FROM (SELECT * FROM points QUALIFY row_number() OVER (PARTITION BY coin_name ORDER BY ts DESC) <= 100)
