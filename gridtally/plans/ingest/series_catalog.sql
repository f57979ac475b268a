SELECT * FROM measure_catalog WHERE name = 'system_imbalance'
