SELECT point_no, ts, price_usd FROM ${history_last_100} WHERE coin_name = 'quorlith'
