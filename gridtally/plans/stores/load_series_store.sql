SELECT domain, $month(delivery_start) AS month_end,
       count(DISTINCT id) AS n_series, count(*) AS stored_rows,
       CAST(sum(readings) AS BIGINT) AS readings,
       min(value) AS min_value, max(value) AS max_value, sum(value) AS sum_value
FROM largest_readings
GROUP BY ALL
