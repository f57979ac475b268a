WITH points AS (
    SELECT portfolio_id, balance_zone, delivery_start,
           CAST(date_trunc('week', delivery_day) AS DATE) AS week_start,
           unnest(['pnl_balancing_portfolio', 'odchylka_mnozstvi', 'system_imbalance', 'imbalance',
                   'counter_imbalance']) AS series,
           unnest([pnl_balancing_portfolio, odchylka_mnozstvi, system_imbalance, imbalance,
                   counter_imbalance]) AS value
    FROM dated_hours
)
SELECT portfolio_id, balance_zone, series, week_start, count(*) AS points,
       arg_min(value, delivery_start) AS open_value, arg_max(value, delivery_start) AS close_value,
       min(value) AS min_value, max(value) AS max_value,
       first(delivery_start ORDER BY round(value, 6), delivery_start) AS min_at,
       first(delivery_start ORDER BY round(value, 6) DESC, delivery_start) AS max_at
FROM points
GROUP BY ALL
