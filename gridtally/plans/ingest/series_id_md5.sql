SELECT * EXCLUDE (source_id, unit) FROM measure_catalog
