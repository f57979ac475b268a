SELECT portfolio_id, balance_zone, component AS segment,
       CAST(isodow(delivery_day) AS INT) AS weekday,
       CAST(hour($local(delivery_start)) AS INT) AS clock_hour,
       count(*) AS hours, avg(quantity) AS mean_deviation, avg(abs(quantity)) AS mean_abs_deviation,
       sum(amount) AS pnl, count(*) FILTER (quantity > 0) / count(*) AS long_share
FROM component_hours
WHERE component <> 'portfolio'
GROUP BY ALL
