WITH marked AS (
    SELECT *, delivery_start - to_hours(row_number() OVER (
               PARTITION BY portfolio_id, balance_zone, segment, value ORDER BY delivery_start)) AS run
    FROM meter_values
    WHERE $full_hour(delivery_start) AND value <> 0
)
SELECT portfolio_id, balance_zone, segment, min(delivery_start) AS first_hour,
       max(delivery_start) AS last_hour, count(*) AS hours, value
FROM marked
GROUP BY portfolio_id, balance_zone, segment, value, run
HAVING count(*) >= 4
