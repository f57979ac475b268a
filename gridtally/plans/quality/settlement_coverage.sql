WITH classed AS (
    SELECT *, CASE WHEN system_imbalance IS NULL THEN 'no_market'
                   WHEN imbalance IS NULL AND counter_imbalance IS NULL THEN 'no_price'
                   ELSE 'settled' END AS fate
    FROM pivot_portfolio
    LEFT JOIN zone_hours USING (balance_zone, delivery_start)
)
SELECT portfolio_id, balance_zone, $month(delivery_start) AS month_end,
       count(*) AS portfolio_hours,
       count(*) FILTER (fate = 'no_market') AS no_market_hours,
       count(*) FILTER (fate = 'no_price') AS no_price_hours,
       count(*) FILTER (fate = 'settled') AS settled_hours,
       count(*) FILTER (fate = 'settled' AND imbalance + counter_imbalance IS NULL) AS one_price_hours,
       coalesce(sum(list_sum([if(metering_b2b IS NULL, vspot_b2b, 0),
                              if(metering_b2c IS NULL, vspot_b2c, 0),
                              if(metering_prod IS NULL, vspot_prod, 0)]))
                FILTER (fate = 'settled'), 0) AS unmetered_mwh,
       coalesce(sum(list_sum([if(vspot_b2b IS NULL, metering_b2b, 0),
                              if(vspot_b2c IS NULL, metering_b2c, 0),
                              if(vspot_prod IS NULL, metering_prod, 0)]))
                FILTER (fate = 'settled'), 0) AS unforecast_mwh
FROM classed
GROUP BY ALL
