SELECT domain, id, delivery_start, value,
       $day(delivery_start) AS delivery_day,
       CAST(hour($local(delivery_start)) AS INT) AS clock_hour,
       $in_window(delivery_start) AS in_window
FROM all_readings
