SELECT portfolio_id, balance_zone, $month(delivery_start) AS month_end, segment, count(*) AS hours,
       avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
       sum(abs(miss)) / nullif(sum(abs(actual)), 0) AS wape
FROM forecast_pairs
GROUP BY ALL
