SELECT balance_zone, file_name, line_no, den, $read_day(den) AS delivery_day
FROM imbalance_extracts
