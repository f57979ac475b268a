WITH cells AS (
    SELECT file_id, position, coalesce(label, file_name) AS revision, $cell(den) AS den,
           $cell(hodina) AS hour_text, $cell(systemova_odchylka_mwh) AS value_text
    FROM delivered_records
    LEFT JOIN revision_files USING (file_name)
    WHERE kind = 'imbalance_extracts'
),
anchored AS (
    SELECT *, $read_day(den) AS delivery_day,
           min($read_day(den)) OVER (PARTITION BY file_id) AS first_day
    FROM cells
)
SELECT file_id, position, revision, delivery_day,
       if(regexp_full_match(hour_text, ' *[0-9][0-9]? *'), try_cast(hour_text AS INT), NULL) AS hodina,
       $read_number(value_text) AS value,
       $midnight(first_day) + to_hours(position - 1) AS delivery_start
FROM anchored
