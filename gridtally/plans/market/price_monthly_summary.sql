SELECT balance_zone, name, $month(delivery_start) AS month_end,
       count(*) AS hours, count(*) FILTER (value < 0) AS negative_hours, avg(value) AS base_price,
       avg(value) FILTER (isodow($local(delivery_start)) <= 5
                          AND hour($local(delivery_start)) BETWEEN 8 AND 19) AS peak_price,
       min(value) AS min_price, max(value) AS max_price, stddev_samp(value) AS volatility
FROM named_prices
WHERE commodity = 'EE'
GROUP BY ALL
