SELECT DISTINCT balance_zone, file_name, coalesce(label, file_name) AS revision
FROM imbalance_extracts
LEFT JOIN revision_files USING (file_name)
