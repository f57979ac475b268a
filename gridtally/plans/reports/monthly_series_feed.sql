SELECT portfolio_id, balance_zone, month_end, strftime(month_end, '%Y-%m') AS month_label,
       'pnl_balancing_b2c' AS series, pnl_balancing_b2c AS value
FROM pnl_monthly
