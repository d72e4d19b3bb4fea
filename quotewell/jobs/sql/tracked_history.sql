SELECT ts, coin_name, price_usd FROM price_history WHERE coin_name IN (SELECT coin_name FROM tracked_coins)
