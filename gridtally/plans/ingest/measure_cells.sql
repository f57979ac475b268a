-- Every measure cell of the known files that has an hour, with or without a number.
WITH cells AS (
    SELECT balance_zone, revision, delivery_start,
           unnest(['systemova_odchylka_mwh', 'regulace_plus_mwh', 'regulace_minus_mwh']) AS source_id,
           unnest([systemova_odchylka_mwh, regulace_plus_mwh, regulace_minus_mwh]) AS cell
    FROM hourly_index
    JOIN imbalance_extracts USING (balance_zone, file_name, line_no)
    JOIN revision_files USING (file_name)
    WHERE delivery_start IS NOT NULL
)
SELECT * EXCLUDE (cell), $read_number(cell) AS value
FROM cells
