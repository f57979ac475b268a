WITH breached AS (
    SELECT portfolio_id, balance_zone,
           CASE role WHEN 'kladna_odchylka_mnozstvi' THEN 'long'
                     WHEN 'zaporna_odchylka_mnozstvi' THEN 'short' END AS side,
           delivery_start, max(value) AS value
    FROM selected_readings
    WHERE value >= 1 AND side IS NOT NULL
    GROUP BY ALL
),
neighbours AS (
    SELECT *, lag(delivery_start) OVER (
               PARTITION BY portfolio_id, balance_zone, side ORDER BY delivery_start) AS earlier
    FROM breached
),
chained AS (
    SELECT *, count(*) FILTER (earlier + INTERVAL 2 HOUR < delivery_start) OVER (
               PARTITION BY portfolio_id, balance_zone, side ORDER BY delivery_start) AS spell
    FROM neighbours
)
SELECT portfolio_id, balance_zone, side, min(delivery_start) AS first_breach,
       max(delivery_start) AS last_breach, count(*) AS breaches, max(value) AS peak_mwh
FROM chained
GROUP BY portfolio_id, balance_zone, side, spell
HAVING count(*) >= 3
