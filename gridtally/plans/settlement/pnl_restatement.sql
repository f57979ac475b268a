WITH known_at_close AS (
    SELECT *
    FROM (SELECT *, $month(delivery_start) + 3 AS closing_day FROM selected_readings)
    WHERE domain <> 'portfolio' OR loaded_at < $midnight(closing_day)
)
SELECT portfolio_id, balance_zone, month_end,
       count(b.pnl_balancing_portfolio) AS hours_booked,
       count(*) AS hours_final,
       coalesce(sum(b.pnl_balancing_portfolio), 0) AS pnl_booked,
       sum(f.pnl_balancing_portfolio) AS pnl_final,
       coalesce(sum(b.pnl_balancing_b2b + b.pnl_balancing_b2c + b.pnl_balancing_prod), 0)
           AS segments_booked,
       sum(f.pnl_balancing_b2b + f.pnl_balancing_b2c + f.pnl_balancing_prod) AS segments_final
FROM dated_hours AS f
LEFT JOIN ($settle(known_at_close)) AS b USING (portfolio_id, balance_zone, delivery_start)
GROUP BY ALL
