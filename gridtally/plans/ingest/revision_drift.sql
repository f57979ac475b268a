WITH pairs AS (
    SELECT balance_zone, $month(delivery_start) AS month_end,
           unnest(['V0_V1', 'V1_V2', 'V0_V2']) AS step,
           unnest([value_v0, value_v1, value_v0]) AS earlier,
           unnest([value_v1, value_v2, value_v2]) AS later
    FROM current_revision
)
SELECT balance_zone, month_end, step,
       count(*) AS hours,
       count(*) FILTER (later <> earlier) AS changed_hours,
       count(*) FILTER (sign(later) <> sign(earlier)) AS sign_flips,
       avg(later - earlier) AS mean_change,
       avg(abs(later - earlier)) AS mean_abs_change,
       max(abs(later - earlier)) AS max_abs_change
FROM pairs
WHERE earlier IS NOT NULL AND later IS NOT NULL
GROUP BY ALL
