SELECT * FROM selected_readings WHERE domain <> 'market'
UNION ALL BY NAME
SELECT 'market' AS domain, id, balance_zone, 'system_imbalance' AS role, delivery_start, value
FROM ingest_revisions
WHERE type = 'current'
