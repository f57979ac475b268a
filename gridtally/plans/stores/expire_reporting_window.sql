SELECT if(delivery_start < $midnight('2023-01-01'), 'archive', 'live') AS location, domain, id,
       count(*) AS readings,
       min(delivery_start) AS first_delivery, max(delivery_start) AS last_delivery
FROM all_readings
GROUP BY ALL
