SELECT portfolio_id, balance_zone, delivery_start,
       pnl_balancing_b2b, pnl_balancing_b2c, pnl_balancing_prod
FROM settle_hourly
