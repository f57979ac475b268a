SELECT * FROM sink_csv_overwrite
UNION ALL
SELECT id, delivery_start, value FROM delivered_readings WHERE domain = 'market'
