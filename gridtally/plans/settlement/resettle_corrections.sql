SELECT portfolio_id, balance_zone, $month(delivery_start) AS month_end,
       count(b.pnl_balancing_portfolio) AS hours_before,
       count(*) AS hours_after,
       count(*) FILTER (b.pnl_balancing_portfolio IS NULL
           OR abs(a.pnl_balancing_portfolio - b.pnl_balancing_portfolio) > 1e-6
           OR abs(a.pnl_balancing_b2b - b.pnl_balancing_b2b) > 1e-6
           OR abs(a.pnl_balancing_b2c - b.pnl_balancing_b2c) > 1e-6
           OR abs(a.pnl_balancing_prod - b.pnl_balancing_prod) > 1e-6) AS changed_hours,
       coalesce(sum(b.pnl_balancing_portfolio), 0) AS pnl_before,
       sum(a.pnl_balancing_portfolio) AS pnl_after,
       coalesce(sum(b.pnl_balancing_b2b + b.pnl_balancing_b2c + b.pnl_balancing_prod), 0)
           AS segments_before,
       sum(a.pnl_balancing_b2b + a.pnl_balancing_b2c + a.pnl_balancing_prod) AS segments_after
FROM corrected_hours AS a
LEFT JOIN settle_hourly AS b USING (portfolio_id, balance_zone, delivery_start)
GROUP BY ALL
