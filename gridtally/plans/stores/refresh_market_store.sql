WITH earlier AS (
    SELECT balance_zone, type, delivery_start, max(value) AS old_value
    FROM all_readings
    JOIN market_data_head USING (id)
    WHERE domain = 'market' AND name = 'system_imbalance'
    GROUP BY ALL
)
SELECT balance_zone, type, delivery_start,
       CASE WHEN old_value IS NULL THEN 'insert'
            WHEN value IS NULL THEN 'delete'
            ELSE 'update' END AS change,
       old_value, value AS new_value
FROM earlier
FULL JOIN ingest_revisions USING (balance_zone, type, delivery_start)
WHERE old_value IS DISTINCT FROM value
