WITH marked AS (
    SELECT *, ['short', 'balanced', 'long'][sign(system_imbalance) + 2] AS side,
           delivery_start - to_hours(row_number() OVER (
               PARTITION BY balance_zone, sign(system_imbalance) ORDER BY delivery_start)) AS run
    FROM zone_hours
    WHERE system_imbalance IS NOT NULL AND $full_hour(delivery_start)
)
SELECT balance_zone, min(delivery_start) AS first_hour, max(delivery_start) AS last_hour, side,
       count(*) AS hours, sum(system_imbalance) AS energy_mwh, max(abs(system_imbalance)) AS peak_mwh
FROM marked
GROUP BY balance_zone, side, run
