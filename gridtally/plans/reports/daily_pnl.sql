SELECT portfolio_id, balance_zone, delivery_day, sum(pnl_balancing_portfolio) AS pnl
FROM dated_hours
GROUP BY ALL
