SELECT portfolio_id, balance_zone,
       CAST(row_number() OVER (PARTITION BY portfolio_id, balance_zone
                               ORDER BY round(correlation, 9), partner_id) AS INT) AS place,
       partner_id, shared_hours, correlation
FROM portfolio_correlations
QUALIFY place <= 3
