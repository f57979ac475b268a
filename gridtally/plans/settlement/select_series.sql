WITH chosen AS (
    SELECT 'market' AS domain, id, CAST(NULL AS BIGINT) AS portfolio_id, balance_zone, name,
           name AS role
    FROM market_data_head
    WHERE type = 'current' AND name = 'system_imbalance'
    UNION
    SELECT 'prices', id, NULL, balance_zone, name, name
    FROM market_prices_head
    WHERE commodity = 'EE' AND name IN ('imbalance', 'counter_imbalance')
    UNION
    SELECT 'portfolio', id, portfolio_id, balance_zone, name, role
    FROM filter_catalog
    JOIN volume_roles USING (name)
)
SELECT * FROM chosen WHERE balance_zone IS NOT NULL
