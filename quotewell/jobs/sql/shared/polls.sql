-- Each poll once. object_text is its body if the poll is good.
SELECT DISTINCT *, CASE
    WHEN http_status < 400 AND json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body
END AS object_text
FROM price_snapshots
