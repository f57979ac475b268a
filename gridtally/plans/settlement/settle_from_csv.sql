-- In a CSV file an empty id or zone cannot be told from a null one.
WITH surviving AS (SELECT * FROM selected_readings WHERE id <> '' AND balance_zone <> '')
SELECT portfolio_id, balance_zone, $day(delivery_start) AS delivery_day, count(*) AS hours,
       $pnl_sums()
FROM ($settle(surviving))
GROUP BY ALL
