WITH neighbours AS (
    SELECT domain, id, delivery_start AS later,
           lag(delivery_start) OVER (PARTITION BY domain, id ORDER BY delivery_start) AS earlier
    FROM largest_readings
    WHERE $full_hour(delivery_start)
      AND NOT (domain = 'prices' AND id IN (SELECT id FROM market_prices_head WHERE tenor = 'P1D'))
)
SELECT domain, id, earlier + INTERVAL 1 HOUR AS gap_start, later - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', earlier, later) - 1 AS missing_hours
FROM neighbours
WHERE missing_hours > 0
