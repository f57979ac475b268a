SELECT portfolio_id, balance_zone, month_end, count(*) AS hours,
       min(delivery_start) AS first_delivery, max(delivery_start) AS last_delivery, $pnl_sums()
FROM dated_hours
GROUP BY ALL
