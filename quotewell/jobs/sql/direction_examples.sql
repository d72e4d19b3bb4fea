WITH usable AS ${shared/usable_prices}
SELECT
    this.coin_name,
    this.ts,
    this.price_usd,
    (this.price_usd - m.price_usd) / m.price_usd * 100 AS change_10m_pct,
    (this.price_usd - h.price_usd) / h.price_usd * 100 AS change_1h_pct,
    (this.price_usd - d.price_usd) / d.price_usd * 100 AS change_24h_pct,
    outcome.ts AS outcome_ts,
    outcome.price_usd > this.price_usd AS went_up
FROM usable this
ASOF LEFT JOIN usable m ON m.coin_name = this.coin_name AND m.ts <= this.ts - INTERVAL 10 MINUTE
ASOF LEFT JOIN usable h ON h.coin_name = this.coin_name AND h.ts <= this.ts - INTERVAL 1 HOUR
ASOF LEFT JOIN usable d ON d.coin_name = this.coin_name AND d.ts <= this.ts - INTERVAL 24 HOUR
ASOF JOIN usable outcome ON outcome.coin_name = this.coin_name AND outcome.ts >= this.ts + INTERVAL 10 MINUTE
WHERE outcome.ts <= this.ts + INTERVAL 30 MINUTE AND outcome.price_usd != this.price_usd
