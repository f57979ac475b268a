SELECT DISTINCT id, delivery_start, value
FROM all_readings
WHERE domain = 'portfolio' AND loaded_at <= delivery_start + INTERVAL 168 HOUR
