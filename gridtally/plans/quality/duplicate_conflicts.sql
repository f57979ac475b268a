WITH hours AS (
    SELECT id, delivery_start, count(*) AS readings, count(DISTINCT value) AS distinct_values,
           min(value) AS min_value, max(value) AS max_value,
           first(value ORDER BY loaded_at DESC, value DESC) AS latest_value
    FROM all_readings
    WHERE domain = 'portfolio'
    GROUP BY ALL
)
SELECT *, max_value > latest_value AS max_is_stale FROM hours WHERE distinct_values > 1
