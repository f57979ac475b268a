SELECT balance_zone, delivery_start, $zone_columns()
FROM selected_readings
WHERE domain <> 'portfolio'
GROUP BY ALL
