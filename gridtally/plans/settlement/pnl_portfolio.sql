SELECT portfolio_id, balance_zone, delivery_start, pnl_balancing_portfolio FROM settle_hourly
