WITH staged AS (
    SELECT *
    FROM ${shared/final_attempts}
    WHERE isfinite(price_usd)
    QUALIFY row_number() OVER (PARTITION BY ts, coin_name ORDER BY batch_id DESC, price_usd) = 1
)
SELECT
    ts,
    coin_name,
    coalesce(staged.price_usd, stored.price_usd) AS price_usd,
    CASE
        WHEN stored.ts IS NULL THEN 'inserted'
        WHEN staged.ts IS NOT NULL AND staged.price_usd IS DISTINCT FROM stored.price_usd THEN 'updated'
        ELSE 'kept'
    END AS outcome
FROM price_history stored
FULL JOIN staged USING (ts, coin_name)
