WITH listed AS (
    SELECT portfolio_id, balance_zone, count(DISTINCT role) AS roles FROM select_series GROUP BY ALL
),
hours AS (
    SELECT portfolio_id, balance_zone, delivery_start, $day(delivery_start) AS delivery_day,
           count(DISTINCT role) AS present
    FROM selected_readings
    WHERE domain = 'portfolio' AND $in_window(delivery_start) AND $full_hour(delivery_start)
    GROUP BY ALL
),
days AS (
    SELECT portfolio_id, balance_zone,
           CAST(unnest(generate_series(min(delivery_day), max(delivery_day), INTERVAL 1 DAY)) AS DATE)
               AS delivery_day
    FROM hours
    GROUP BY portfolio_id, balance_zone
),
counted AS (
    SELECT portfolio_id, balance_zone, delivery_day,
           CAST(date_diff('hour', $midnight(delivery_day), $midnight(delivery_day + 1)) AS INT)
               AS expected_hours,
           count(present) AS present_hours,
           count(*) FILTER (present = roles) AS full_hours
    FROM days
    JOIN listed USING (portfolio_id, balance_zone)
    LEFT JOIN hours USING (portfolio_id, balance_zone, delivery_day)
    GROUP BY ALL
)
SELECT *, full_hours = expected_hours AS is_complete FROM counted
