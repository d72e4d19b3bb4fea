WITH usable AS ${shared/usable_prices}
SELECT other.coin_name, other.ts, base.ts AS base_ts, other.price_usd / base.price_usd AS price_in_base
FROM (SELECT * FROM usable WHERE coin_name != 'quorlith') other
ASOF LEFT JOIN (SELECT * FROM usable WHERE coin_name = 'quorlith') base ON base.ts <= other.ts
