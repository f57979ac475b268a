SELECT domain, id, delivery_start, value FROM all_readings WHERE $in_window(delivery_start)
