WITH typed AS (
    SELECT portfolio_id, balance_zone, name, delivery_start, type, max(value) AS value
    FROM all_readings
    JOIN portfolio_data_head USING (id)
    WHERE domain = 'portfolio' AND commodity = 'EE' AND name IS NOT NULL AND balance_zone IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT portfolio_id, balance_zone, name, delivery_start,
           max(type) FILTER (type IN ('V0', 'V1', 'V2')) AS revision,
           arg_max(value, type) FILTER (type IN ('V0', 'V1', 'V2')) AS newest_value,
           max(value) FILTER (type = 'Aktualni') AS current_value
    FROM typed
    GROUP BY ALL
)
SELECT *, if(current_value IS NULL, 'absent', 'differs') AS finding
FROM compared
WHERE newest_value IS NOT NULL AND newest_value IS DISTINCT FROM current_value
