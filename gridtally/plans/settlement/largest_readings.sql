SELECT domain, id, delivery_start, max(value) AS value, count(*) AS readings
FROM all_readings
GROUP BY ALL
