SELECT portfolio_id, balance_zone, delivery_start, $volume_columns()
FROM selected_readings
WHERE domain = 'portfolio' AND $in_window(delivery_start)
GROUP BY ALL
