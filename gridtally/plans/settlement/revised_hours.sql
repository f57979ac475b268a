-- Each revision is settled as if it were a zone of its own, named by revision and zone together.
WITH revised_series AS (
    SELECT 'market' AS domain, id, CAST(NULL AS BIGINT) AS portfolio_id,
           type || balance_zone AS balance_zone, name AS role, false AS measured
    FROM market_data_head
    WHERE name = 'system_imbalance' AND type IN ('V0', 'V1', 'V2')
    UNION
    SELECT 'prices', id, NULL, right(name, 2) || balance_zone, left(name, -3), false
    FROM market_prices_head
    WHERE commodity = 'EE' AND regexp_full_match(name, '(counter_)?imbalance_V[012]')
    UNION
    SELECT 'portfolio', id, portfolio_id, label || balance_zone, role, type = label
    FROM portfolio_data_head
    JOIN volume_roles USING (name)
    JOIN revision_files ON type IN (label, 'prediction')
    WHERE commodity = 'EE'
),
inputs AS (SELECT * FROM all_readings JOIN revised_series USING (domain, id))
SELECT * REPLACE (balance_zone[3:] AS balance_zone), settled.balance_zone[1:2] AS revision
FROM ($settle(inputs)) AS settled
SEMI JOIN (SELECT * FROM inputs WHERE measured) USING (portfolio_id, balance_zone, delivery_start)
