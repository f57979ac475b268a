SELECT id, delivery_start, value FROM all_readings WHERE domain = 'market'
