WITH months AS (
    SELECT portfolio_id, balance_zone, $month(delivery_start) AS month_end, revision,
           count(*) AS hours, $pnl_sums()
    FROM revised_hours
    GROUP BY ALL
)
SELECT this.*, this.pnl_balancing_portfolio - earlier.pnl_balancing_portfolio AS true_up
FROM months AS this
LEFT JOIN months AS earlier
    ON (this.portfolio_id, this.balance_zone, this.month_end)
       = (earlier.portfolio_id, earlier.balance_zone, earlier.month_end)
   AND earlier.revision || this.revision IN ('V0V1', 'V1V2')
