SELECT domain, id, delivery_start, value, portfolio_id, balance_zone, name
FROM selected_readings
WHERE $in_window(delivery_start)
