WITH instants AS (
    SELECT balance_zone, month_end, delivery_start, system_imbalance, imbalance, counter_imbalance,
           sum(odchylka_mnozstvi) AS quantity
    FROM dated_hours
    GROUP BY ALL
),
pooled AS (
    SELECT balance_zone, month_end, sum(abs(quantity)) AS pooled_mwh,
           sum(quantity * $price(quantity)) AS pooled_pnl
    FROM instants
    GROUP BY ALL
),
separate AS (
    SELECT balance_zone, month_end, count(DISTINCT portfolio_id) AS portfolios,
           sum(abs(kladna_odchylka_mnozstvi) + abs(zaporna_odchylka_mnozstvi)) AS gross_mwh,
           sum(pnl_balancing_portfolio) AS separate_pnl
    FROM dated_hours
    GROUP BY ALL
)
SELECT balance_zone, month_end, portfolios, gross_mwh, pooled_mwh, separate_pnl, pooled_pnl,
       pooled_pnl - separate_pnl AS gain
FROM separate
JOIN pooled USING (balance_zone, month_end)
