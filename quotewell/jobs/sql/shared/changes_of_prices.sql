-- The changes at every row of the relation "prices", which the including statement defines.
WITH known AS (SELECT ts, coin_name, CASE WHEN isfinite(price_usd) THEN price_usd END AS price FROM prices)
SELECT
    this.coin_name,
    this.ts,
    this.price AS current_price,
    (this.price - h.price) / nullif(h.price, 0) * 100 AS change_1h_pct,
    (this.price - d.price) / nullif(d.price, 0) * 100 AS change_24h_pct,
    (this.price - w.price) / nullif(w.price, 0) * 100 AS change_7d_pct
FROM known this
ASOF LEFT JOIN known h ON h.coin_name = this.coin_name AND h.ts <= this.ts - INTERVAL 1 HOUR
ASOF LEFT JOIN known d ON d.coin_name = this.coin_name AND d.ts <= this.ts - INTERVAL 24 HOUR
ASOF LEFT JOIN known w ON w.coin_name = this.coin_name AND w.ts <= this.ts - INTERVAL 168 HOUR
