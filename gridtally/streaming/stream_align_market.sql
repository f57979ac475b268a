SELECT balance_zone, delivery_start, system_imbalance,
       coalesce(if(system_imbalance > 0, imbalance, counter_imbalance), 0) AS long_price,
       coalesce(if(system_imbalance < 0, imbalance, counter_imbalance), 0) AS short_price
FROM zone_hours
WHERE system_imbalance IS NOT NULL AND coalesce(imbalance, counter_imbalance) IS NOT NULL
