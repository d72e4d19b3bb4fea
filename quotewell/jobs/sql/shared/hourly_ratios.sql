WITH closes AS ${shared/hourly_closes}
SELECT this.coin_name, this.hour_start, this.close_price / earlier.close_price AS ratio
FROM closes this
JOIN closes earlier ON earlier.coin_name = this.coin_name AND earlier.hour_start = this.hour_start - INTERVAL 1 HOUR
