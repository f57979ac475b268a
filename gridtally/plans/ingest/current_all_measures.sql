SELECT balance_zone, source_id, delivery_start, name, unit, value, revision
FROM measure_lookup
QUALIFY revision = max(revision) OVER (PARTITION BY balance_zone, source_id, delivery_start)
