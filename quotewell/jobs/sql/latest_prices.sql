SELECT row_number() OVER (ORDER BY ts DESC, coin_name)::INT AS row_no, ts, coin_name, price_usd
FROM price_history
QUALIFY row_no <= 10
