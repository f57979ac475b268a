SELECT portfolio_id, balance_zone, month_end, component, sum(amount) AS dual_pnl,
       sum(quantity * imbalance) AS single_pnl, sum(quantity * imbalance - amount) AS difference
FROM component_hours
GROUP BY ALL
