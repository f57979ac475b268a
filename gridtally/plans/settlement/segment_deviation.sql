SELECT portfolio_id, balance_zone, delivery_start, deviation_b2b, deviation_b2c, deviation_prod
FROM settle_hourly
