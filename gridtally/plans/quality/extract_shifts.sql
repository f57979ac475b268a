SELECT *,
       if(hodina BETWEEN 1 AND 25,
          date_diff('hour', $midnight(delivery_day), delivery_start) - hodina + 1,
          NULL) AS shift_hours
FROM hourly_index
JOIN imbalance_extracts USING (balance_zone, file_name, line_no)
