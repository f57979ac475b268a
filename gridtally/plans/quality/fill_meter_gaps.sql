WITH neighbours AS (
    SELECT *, lead(value) OVER in_time AS next_value,
           date_diff('hour', delivery_start, lead(delivery_start) OVER in_time) AS apart
    FROM meter_values
    WHERE $full_hour(delivery_start)
    WINDOW in_time AS (PARTITION BY portfolio_id, balance_zone, segment ORDER BY delivery_start)
),
steps AS (SELECT *, unnest(range(1, apart)) AS step FROM neighbours WHERE apart BETWEEN 2 AND 7)
SELECT portfolio_id, balance_zone, segment, delivery_start + to_hours(step) AS delivery_start,
       (value * (apart - step) + next_value * step) / apart AS estimate,
       CAST(apart - 1 AS INT) AS gap_hours
FROM steps
