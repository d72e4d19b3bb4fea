-- DuckDB maps single characters only, so the sharp s is spelt out first.
SELECT
    coin_name,
    row_number() OVER (ORDER BY coin_name) AS list_no,
    CASE
        WHEN unicode(coin_name) > 65535 THEN coin_name
        ELSE upper(replace(coin_name[:1], 'ß', 'ss')) || coin_name[2:]
    END AS label
FROM (SELECT DISTINCT coin_name FROM price_history)
