SELECT balance_zone, commodity, name, delivery_start, max(value) AS value
FROM all_readings
JOIN market_prices_head USING (id)
WHERE domain = 'prices' AND balance_zone IS NOT NULL AND name IS NOT NULL
GROUP BY ALL
