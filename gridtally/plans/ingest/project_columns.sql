SELECT balance_zone, file_name, line_no, den, hodina, systemova_odchylka_mwh
FROM imbalance_extracts
