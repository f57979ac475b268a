SELECT domain, id, $day(delivery_start) AS delivery_day, count(*) AS readings,
       sum(value) AS sum_value,
       min(delivery_start) AS first_delivery, max(delivery_start) AS last_delivery
FROM delivered_readings
WHERE file_id IN (SELECT min(file_id) FROM inbox_files GROUP BY kind, content)
GROUP BY ALL
