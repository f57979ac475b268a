SELECT balance_zone, file_name, line_no, revision, delivery_day,
       row_number() OVER in_file AS position,
       $midnight(first_day) + to_hours(row_number() OVER in_file - 1) AS delivery_start
FROM parse_local_date
JOIN extract_extent USING (balance_zone, file_name)
JOIN revision_label USING (balance_zone, file_name)
WINDOW in_file AS (PARTITION BY balance_zone, file_name ORDER BY line_no)
