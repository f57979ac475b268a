WITH stated AS (
    SELECT *,
           row_number() OVER (PARTITION BY balance_zone, file_name ORDER BY line_no)
           - row_number() OVER (PARTITION BY balance_zone, file_name, shift_hours ORDER BY line_no)
               AS run
    FROM extract_shifts
    WHERE shift_hours IS NOT NULL
)
SELECT balance_zone, file_name, min(line_no) AS first_line, max(line_no) AS last_line,
       count(*) AS n_rows, shift_hours
FROM stated
WHERE shift_hours <> 0
GROUP BY balance_zone, file_name, shift_hours, run
