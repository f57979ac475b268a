WITH totals AS (
    SELECT today.*,
           sum(past.pnl) FILTER (last_day(past.delivery_day) = last_day(today.delivery_day))
               AS month_to_date,
           sum(past.pnl) FILTER (year(past.delivery_day) = year(today.delivery_day)) AS year_to_date,
           sum(past.pnl) FILTER (today.delivery_day - past.delivery_day < 7) AS last_7_days,
           sum(past.pnl) AS cumulative
    FROM daily_pnl AS today
    JOIN daily_pnl AS past USING (portfolio_id, balance_zone)
    WHERE past.delivery_day <= today.delivery_day
    GROUP BY ALL
)
SELECT *,
       greatest(0, max(cumulative) OVER (PARTITION BY portfolio_id, balance_zone ORDER BY delivery_day))
           - cumulative AS drawdown
FROM totals
