WITH periods AS (
    SELECT *, unnest(['month', 'quarter', 'year', 'all']) AS period,
           CAST(unnest([date_trunc('month', month_end), date_trunc('quarter', month_end),
                        date_trunc('year', month_end), NULL]) AS DATE) AS period_start
    FROM dated_hours
)
SELECT ['portfolio', 'zone', NULL, 'total'][grouping(balance_zone, portfolio_id) + 1] AS scope,
       period, balance_zone, portfolio_id, period_start, count(*) AS hours, $pnl_sums()
FROM periods
GROUP BY period, period_start, ROLLUP (balance_zone, portfolio_id)
