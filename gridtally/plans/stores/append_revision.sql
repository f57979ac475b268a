SELECT balance_zone, delivery_start,
       coalesce(value_v1, value_v0) AS old_value, value_v2 AS new_value,
       CASE WHEN old_value IS NULL THEN 'inserted'
            WHEN old_value = new_value THEN 'unchanged'
            ELSE 'updated' END AS change
FROM current_revision
WHERE value_v2 IS NOT NULL
