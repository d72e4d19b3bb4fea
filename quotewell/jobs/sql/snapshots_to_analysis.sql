WITH prices AS (
    SELECT polled_at AS ts, coin_name, arg_min(price, snapshot_id) AS price_usd
    FROM ${snapshot_quotes}
    WHERE currency = 'usd'
    GROUP BY ALL
)
SELECT
    coin_name,
    count(*) OVER coin AS n_prices,
    ts AS latest_ts,
    current_price,
    change_1h_pct,
    change_24h_pct,
    change_7d_pct
FROM ${shared/changes_of_prices}
WINDOW coin AS (PARTITION BY coin_name)
QUALIFY ts = max(ts) OVER coin
