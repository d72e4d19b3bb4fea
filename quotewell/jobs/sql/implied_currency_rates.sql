WITH quotes AS (SELECT * FROM ${snapshot_quotes} WHERE price > 0)
SELECT
    timezone('UTC', other.polled_at)::DATE AS rate_date,
    other.currency,
    count(*) AS n_observations,
    median(other.price / dollar.price) AS median_rate,
    min(other.price / dollar.price) AS min_rate,
    max(other.price / dollar.price) AS max_rate
FROM quotes other
JOIN quotes dollar USING (snapshot_id, coin_name)
WHERE dollar.currency = 'usd' AND other.currency != 'usd'
GROUP BY ALL
