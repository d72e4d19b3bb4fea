WITH placed AS (
    SELECT *, epoch_us(min(ts) OVER coin) AS first_us, epoch_us(max(ts) OVER coin) AS last_us
    FROM ${shared/usable_prices}
    WINDOW coin AS (PARTITION BY coin_name)
)
SELECT coin_name, ts, (50::HUGEINT * (epoch_us(ts) - first_us) // (last_us - first_us + 1))::INT AS bucket_no, price_usd
FROM placed
QUALIFY row_number() OVER (PARTITION BY coin_name, bucket_no ORDER BY price_usd, ts) = 1
    OR row_number() OVER (PARTITION BY coin_name, bucket_no ORDER BY price_usd DESC, ts) = 1
