SELECT coin_name, row_number() OVER (PARTITION BY coin_name ORDER BY ts)::INT AS point_no, ts, price_usd
FROM (SELECT * FROM price_history QUALIFY row_number() OVER (PARTITION BY coin_name ORDER BY ts DESC) <= 100)
