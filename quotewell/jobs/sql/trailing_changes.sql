WITH prices AS (SELECT * FROM price_history)
SELECT * FROM ${shared/changes_of_prices}
