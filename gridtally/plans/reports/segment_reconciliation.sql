WITH bridge AS (
    SELECT *, pnl_balancing_b2b + pnl_balancing_b2c + pnl_balancing_prod AS separate,
           deviation_b2b + deviation_b2c + deviation_prod AS deviation,
           deviation * $price(deviation) AS netted,
           odchylka_mnozstvi * $price(odchylka_mnozstvi) AS as_net
    FROM dated_hours
)
SELECT portfolio_id, balance_zone, month_end, sum(separate) AS segments_pnl,
       sum(netted - separate) AS netting_effect, sum(as_net - netted) AS volume_effect,
       sum(pnl_balancing_portfolio - as_net) AS leg_effect,
       sum(pnl_balancing_portfolio) AS portfolio_pnl
FROM bridge
GROUP BY ALL
