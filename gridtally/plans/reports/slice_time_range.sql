SELECT *
FROM settle_hourly
WHERE delivery_start BETWEEN $midnight('2023-01-01') AND $midnight('2023-01-31')
