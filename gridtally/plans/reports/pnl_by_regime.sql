WITH quantities AS (
    SELECT *, unnest(['b2b', 'b2c', 'prod', 'long_leg', 'short_leg']) AS component,
           unnest([deviation_b2b, deviation_b2c, deviation_prod, kladna_odchylka_mnozstvi,
                   zaporna_odchylka_mnozstvi]) AS quantity
    FROM dated_hours
)
SELECT portfolio_id, balance_zone, month_end, component,
       if(quantity > 0, 'long', 'short') AS side,
       ['short', 'balanced', 'long'][sign(system_imbalance) + 2] AS system_side,
       count(*) AS hours, sum(quantity) AS quantity_mwh, sum(quantity * $price(quantity)) AS pnl,
       sum(quantity * $price(quantity)) / sum(quantity) AS average_price
FROM quantities
WHERE quantity <> 0
GROUP BY ALL
