WITH usable AS ${shared/usable_prices},
worst AS (
    SELECT coin_name, ts AS trough_ts, peak, (peak - price_usd) / peak * 100 AS drawdown_pct
    FROM (SELECT *, max(price_usd) OVER (PARTITION BY coin_name ORDER BY ts) AS peak FROM usable)
    QUALIFY row_number() OVER (PARTITION BY coin_name ORDER BY drawdown_pct DESC, ts) = 1
)
SELECT
    coin_name,
    drawdown_pct,
    min(ts) FILTER (drawdown_pct > 0 AND price_usd = peak) AS peak_ts,
    min(trough_ts) FILTER (drawdown_pct > 0) AS trough_ts,
    min(ts) FILTER (drawdown_pct > 0 AND price_usd >= peak AND ts > worst.trough_ts) AS recovered_ts
FROM worst
JOIN usable USING (coin_name)
GROUP BY coin_name, drawdown_pct
