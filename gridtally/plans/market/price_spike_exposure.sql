WITH dear AS (
    SELECT *, lag(delivery_start) OVER (PARTITION BY balance_zone ORDER BY delivery_start) AS earlier
    FROM zone_hours
    WHERE imbalance >= 6000
),
chained AS (
    SELECT *, count(*) FILTER (earlier + INTERVAL 3 HOUR < delivery_start)
                  OVER (PARTITION BY balance_zone ORDER BY delivery_start) AS spike
    FROM dear
),
spikes AS (
    SELECT balance_zone, min(delivery_start) AS spike_start, max(delivery_start) AS spike_end,
           max(imbalance) AS peak_price
    FROM chained
    GROUP BY balance_zone, spike
)
SELECT balance_zone, spike_start, portfolio_id, spike_end, peak_price, count(*) AS hours,
       sum(odchylka_mnozstvi) AS net_mwh, sum(pnl_balancing_portfolio) AS pnl
FROM spikes
JOIN settle_hourly USING (balance_zone)
WHERE delivery_start BETWEEN spike_start AND spike_end
GROUP BY ALL
