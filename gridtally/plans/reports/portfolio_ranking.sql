WITH months AS (
    SELECT portfolio_id, balance_zone, month_end,
           sum(abs(metering_b2b) + abs(metering_b2c) + abs(metering_prod)) AS volume_mwh,
           sum(pnl_balancing_portfolio) AS pnl
    FROM dated_hours
    GROUP BY ALL
),
placed AS (
    SELECT *, pnl / volume_mwh AS pnl_per_mwh,
           rank() OVER (league ORDER BY round(pnl / volume_mwh, 6) DESC) AS place,
           count(*) OVER league AS peers
    FROM months
    WHERE volume_mwh > 0
    WINDOW league AS (PARTITION BY balance_zone, month_end)
),
carried AS (
    SELECT portfolio_id, balance_zone, last_day(month_end + 1) AS month_end, place AS previous_place
    FROM placed
)
SELECT * FROM placed LEFT JOIN carried USING (portfolio_id, balance_zone, month_end)
