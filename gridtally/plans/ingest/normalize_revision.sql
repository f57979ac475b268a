SELECT series.*, delivery_start, value
FROM measure_catalog AS series
JOIN unpivot_measures USING (balance_zone, source_id)
WHERE type = revision
