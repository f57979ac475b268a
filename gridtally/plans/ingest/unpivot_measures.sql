SELECT * FROM measure_cells WHERE value IS NOT NULL
