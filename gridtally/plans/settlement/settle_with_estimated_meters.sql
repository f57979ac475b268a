WITH hours AS (
    SELECT portfolio_id, balance_zone, delivery_start, system_imbalance, imbalance, counter_imbalance,
           unnest(['b2b', 'b2c', 'prod']) AS segment,
           unnest([deviation_b2b, deviation_b2c, deviation_prod]) AS deviation,
           unnest([pnl_balancing_b2b, pnl_balancing_b2c, pnl_balancing_prod]) AS pnl
    FROM settle_hourly
),
mended AS (
    SELECT *, deviation - coalesce(estimate, 0) AS new_deviation
    FROM hours
    LEFT JOIN fill_meter_gaps USING (portfolio_id, balance_zone, segment, delivery_start)
)
SELECT portfolio_id, balance_zone, $month(delivery_start) AS month_end, segment,
       count(*) AS hours,
       count(estimate) AS estimated_hours,
       coalesce(sum(estimate), 0) AS estimated_mwh,
       sum(pnl) AS pnl_before,
       sum(new_deviation * $price(new_deviation)) AS pnl_after,
       pnl_after - pnl_before AS difference
FROM mended
GROUP BY portfolio_id, balance_zone, month_end, segment
