SELECT portfolio_id, zones.*, volumes.* EXCLUDE (portfolio_id, balance_zone, delivery_start)
FROM pivot_portfolio AS volumes
JOIN zone_hours AS zones USING (balance_zone, delivery_start)
WHERE system_imbalance IS NOT NULL AND coalesce(imbalance, counter_imbalance) IS NOT NULL
