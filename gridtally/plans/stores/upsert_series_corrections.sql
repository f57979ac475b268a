WITH winners AS (
    SELECT domain, id, delivery_start, value, file_id
    FROM delivered_readings
    JOIN inbox_files USING (file_id)
    QUALIFY row_number() OVER (PARTITION BY domain, id, delivery_start
                               ORDER BY received_at DESC, file_id DESC, position DESC) = 1
)
SELECT domain, id, delivery_start, coalesce(winners.value, loaded.value) AS value, file_id,
       CASE WHEN file_id IS NULL THEN 'kept'
            WHEN loaded.value IS NULL THEN 'inserted'
            WHEN loaded.value = winners.value THEN 'unchanged'
            ELSE 'updated' END AS change
FROM largest_readings AS loaded
FULL JOIN winners USING (domain, id, delivery_start)
