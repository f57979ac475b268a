SELECT *, $day(delivery_start) AS delivery_day, $month(delivery_start) AS month_end
FROM settle_hourly
