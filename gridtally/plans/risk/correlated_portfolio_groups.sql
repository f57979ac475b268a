WITH RECURSIVE linked AS (SELECT * FROM portfolio_correlations WHERE round(correlation, 9) >= 0.4),
reachable AS (
    SELECT DISTINCT portfolio_id, balance_zone, portfolio_id AS member FROM net_imbalance
    UNION
    SELECT reachable.portfolio_id, reachable.balance_zone, partner_id
    FROM reachable
    JOIN linked ON linked.portfolio_id = member AND linked.balance_zone = reachable.balance_zone
)
SELECT portfolio_id, balance_zone, min(member) AS group_id, count(DISTINCT member) AS group_size,
       count(DISTINCT partner_id) AS links
FROM reachable
LEFT JOIN linked USING (portfolio_id, balance_zone)
GROUP BY ALL
