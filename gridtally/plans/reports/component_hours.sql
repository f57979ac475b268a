SELECT *,
       unnest(['b2b', 'b2c', 'prod', 'portfolio']) AS component,
       unnest([deviation_b2b, deviation_b2c, deviation_prod, odchylka_mnozstvi]) AS quantity,
       unnest([pnl_balancing_b2b, pnl_balancing_b2c, pnl_balancing_prod, pnl_balancing_portfolio])
           AS amount
FROM dated_hours
