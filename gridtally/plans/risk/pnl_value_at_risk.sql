WITH history AS (
    SELECT today.*, past.pnl AS past_pnl, count(*) OVER same_day AS history_days,
           row_number() OVER (same_day ORDER BY past.pnl) AS lowest
    FROM daily_pnl AS today
    JOIN daily_pnl AS past USING (portfolio_id, balance_zone)
    WHERE today.delivery_day - past.delivery_day BETWEEN 1 AND 60
    WINDOW same_day AS (PARTITION BY portfolio_id, balance_zone, today.delivery_day)
)
SELECT portfolio_id, balance_zone, delivery_day, pnl, history_days,
       0 - max(past_pnl) AS value_at_risk, 0 - avg(past_pnl) AS expected_shortfall,
       round(pnl, 6) < round(max(past_pnl), 6) AS breached
FROM history
WHERE history_days >= 14 AND lowest <= ceil(history_days / 20)
GROUP BY portfolio_id, balance_zone, delivery_day, pnl, history_days
