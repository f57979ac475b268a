WITH hours AS (
    SELECT portfolio_id, balance_zone, delivery_start, step, revision = right(step, 2) AS is_later,
           kladna_odchylka_mnozstvi AS long_leg, zaporna_odchylka_mnozstvi AS short_leg,
           sign(system_imbalance) AS grid, imbalance, counter_imbalance, pnl_balancing_portfolio AS pnl
    FROM revised_hours
    JOIN (VALUES ('V0_V1'), ('V1_V2')) AS steps (step) ON contains(step, revision)
),
stages AS (
    SELECT portfolio_id, balance_zone, $month(delivery_start) AS month_end, step,
           a.pnl AS earlier, b.pnl AS later,
           b.long_leg * if(sign(b.long_leg) = a.grid, a.imbalance, a.counter_imbalance)
               + b.short_leg * if(sign(b.short_leg) = a.grid, a.imbalance, a.counter_imbalance) AS new_legs,
           b.long_leg * if(sign(b.long_leg) = b.grid, a.imbalance, a.counter_imbalance)
               + b.short_leg * if(sign(b.short_leg) = b.grid, a.imbalance, a.counter_imbalance) AS new_grid
    FROM (SELECT * FROM hours WHERE NOT is_later) AS a
    FULL JOIN (SELECT * FROM hours WHERE is_later) AS b
        USING (portfolio_id, balance_zone, delivery_start, step)
)
SELECT portfolio_id, balance_zone, month_end, step,
       count(later - earlier) AS shared_hours,
       coalesce(sum(new_legs - earlier), 0) AS volume_effect,
       coalesce(sum(new_grid - new_legs), 0) AS direction_effect,
       coalesce(sum(later - new_grid), 0) AS price_effect,
       coalesce(sum(coalesce(later, -earlier)) FILTER (later - earlier IS NULL), 0) AS coverage_effect,
       sum(later) - sum(earlier) AS true_up
FROM stages
GROUP BY ALL
HAVING true_up IS NOT NULL
