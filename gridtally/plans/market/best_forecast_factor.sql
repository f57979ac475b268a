SELECT portfolio_id, balance_zone, segment, hours,
       min(cost) FILTER (candidate = 100) AS base_cost, min(cost) AS best_cost,
       CAST(first(candidate ORDER BY round(cost, 6), abs(candidate - 100), candidate) AS INT)
           AS best_percent
FROM scaling_costs
GROUP BY ALL
