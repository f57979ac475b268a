SELECT balance_zone, delivery_start,
       max(value) FILTER (type = 'V0') AS v0,
       max(value) FILTER (type = 'V1') AS v1,
       max(value) FILTER (type = 'V2') AS v2,
       max(value) FILTER (type = 'current') AS "current"
FROM all_readings
JOIN market_data_head USING (id)
WHERE domain = 'market' AND name = 'system_imbalance' AND type IN ('V0', 'V1', 'V2', 'current')
GROUP BY ALL
