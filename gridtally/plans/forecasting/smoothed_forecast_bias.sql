WITH histories AS (
    SELECT portfolio_id, balance_zone, segment, list(miss ORDER BY place) AS misses
    FROM forecast_pairs
    GROUP BY ALL
),
days AS (
    SELECT portfolio_id, balance_zone, segment, $day(delivery_start) AS delivery_day,
           count(*) AS hours, max(place) AS last_place
    FROM forecast_pairs
    GROUP BY ALL
)
SELECT portfolio_id, balance_zone, segment, delivery_day, hours,
       list_reduce(misses[1:last_place], lambda level, miss: 0.95 * level + 0.05 * miss)
           AS smoothed_bias
FROM days
JOIN histories USING (portfolio_id, balance_zone, segment)
