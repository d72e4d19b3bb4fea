SELECT batch_id, ts, coin_name, price_usd FROM ${shared/final_attempts}
