SELECT *
FROM scan_series_csv
WHERE id IS NOT NULL AND delivery_start IS NOT NULL AND value IS NOT NULL
