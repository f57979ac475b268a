SELECT balance_zone, file_name, min(delivery_day) AS first_day, count(*) AS n_rows
FROM parse_local_date
GROUP BY ALL
