SELECT portfolio_id, balance_zone, month_end,
       CAST(row_number() OVER (PARTITION BY portfolio_id, balance_zone, month_end
                               ORDER BY round(pnl_balancing_portfolio, 6), delivery_start) AS INT)
           AS place,
       delivery_start, pnl_balancing_portfolio, odchylka_mnozstvi, system_imbalance, imbalance,
       counter_imbalance
FROM dated_hours
QUALIFY place <= 5
