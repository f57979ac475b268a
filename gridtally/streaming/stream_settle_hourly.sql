SELECT portfolio_id, balance_zone, delivery_start,
       deviation_b2b, deviation_b2c, deviation_prod, odchylka_mnozstvi,
       pnl_balancing_b2b, pnl_balancing_b2c, pnl_balancing_prod, pnl_balancing_portfolio
FROM settle_hourly
