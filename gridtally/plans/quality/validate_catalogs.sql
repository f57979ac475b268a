WITH offered AS (
    SELECT id, CAST(NULL AS BIGINT) AS owner, balance_zone, name AS role,
           regexp_full_match(unit, '[Mm][Ww][Hh]') AS usual
    FROM market_data_head
    WHERE type = 'current' AND name = 'system_imbalance'
    UNION ALL
    SELECT id, NULL, balance_zone, name, currency = 'CZK'
    FROM market_prices_head
    WHERE commodity = 'EE' AND name IN ('imbalance', 'counter_imbalance')
    UNION ALL
    SELECT id, portfolio_id, balance_zone, role, regexp_full_match(unit, '[Mm][Ww][Hh]')
    FROM filter_catalog
    JOIN volume_roles USING (name)
),
needed AS (
    SELECT DISTINCT portfolio_id, balance_zone,
           unnest(['system_imbalance', 'imbalance', 'counter_imbalance']
                  || (SELECT list(role) FROM volume_roles)) AS role
    FROM portfolio_data_head
    WHERE balance_zone IS NOT NULL
)
SELECT needed.*, count(DISTINCT id) AS n_ids,
       CASE count(DISTINCT id) WHEN 0 THEN 'absent' WHEN 1 THEN 'ok' ELSE 'ambiguous' END AS status,
       count(DISTINCT id) FILTER (usual IS NOT TRUE) AS odd_unit_ids
FROM needed
LEFT JOIN offered
    ON offered.balance_zone = needed.balance_zone AND offered.role = needed.role
   AND coalesce(owner, portfolio_id) = portfolio_id
GROUP BY ALL
