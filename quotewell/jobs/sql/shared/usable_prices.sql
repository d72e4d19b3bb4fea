-- The price rows of which ratios can be taken.
SELECT * FROM price_history WHERE isfinite(price_usd) AND price_usd > 0
