SELECT domain, time_text, delivery_start, count(*) AS n_rows,
       $day(delivery_start) AS delivery_day,
       CAST(hour($local(delivery_start)) AS INT) AS clock_hour
FROM observation_cells
GROUP BY ALL
