SELECT portfolio_id, balance_zone, month_end,
       count(auction_price) AS priced_hours, count(*) - count(auction_price) AS unpriced_hours,
       coalesce(sum(deviation_b2b * auction_price - pnl_balancing_b2b), 0) AS cost_b2b,
       coalesce(sum(deviation_b2c * auction_price - pnl_balancing_b2c), 0) AS cost_b2c,
       coalesce(sum(deviation_prod * auction_price - pnl_balancing_prod), 0) AS cost_prod,
       coalesce(sum(odchylka_mnozstvi * auction_price - pnl_balancing_portfolio), 0) AS cost_portfolio
FROM dated_hours
LEFT JOIN auction_prices USING (balance_zone, delivery_start)
GROUP BY ALL
