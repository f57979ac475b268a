WITH files AS (
    SELECT balance_zone, file_name, count(*) AS n_rows,
           min(delivery_day) AS first_day, max(delivery_day) AS last_day,
           count(*) FILTER (delivery_day IS NULL) AS bad_days,
           count(*) FILTER ($missing(systemova_odchylka_mwh)) AS missing_values,
           count(*) FILTER (NOT $missing(systemova_odchylka_mwh)
                            AND $read_number(systemova_odchylka_mwh) IS NULL) AS unreadable_values,
           count(*) FILTER (shift_hours <> 0) AS misplaced_rows,
           min(line_no) FILTER (shift_hours <> 0) AS first_misplaced_line
    FROM extract_shifts
    GROUP BY ALL
)
SELECT *, bad_days = 0 AND unreadable_values = 0 AND misplaced_rows = 0 AS passed FROM files
