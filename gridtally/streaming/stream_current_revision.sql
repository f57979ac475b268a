SELECT balance_zone, delivery_start, value_current AS value, revision
FROM current_revision
WHERE value_current IS NOT NULL
