WITH typed AS (
    SELECT balance_zone, delivery_start,
           unnest(['V0', 'V1', 'V2', 'current']) AS type,
           unnest([value_v0, value_v1, value_v2, value_current]) AS value
    FROM current_revision
)
SELECT balance_zone, type, delivery_start, id, value
FROM typed
JOIN series_catalog USING (balance_zone, type)
WHERE value IS NOT NULL
