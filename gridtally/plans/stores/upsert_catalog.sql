WITH kept AS (
    SELECT 'market' AS domain, id, source_id, name, balance_zone, CAST(NULL AS TEXT) AS time_text
    FROM market_data_head
    UNION ALL
    SELECT 'prices', id, source_id, name, balance_zone, "timestamp" FROM market_prices_head
    UNION ALL
    SELECT 'portfolio', id, source_id, name, balance_zone, "timestamp" FROM portfolio_data_head
),
candidates AS (
    SELECT * EXCLUDE (time_text), $read_time(time_text) AS exported_at FROM kept
    UNION ALL BY NAME
    SELECT domain, id, source_id, name, balance_zone, exported_at, received_at, file_id, position
    FROM scan_catalog_csv
    JOIN inbox_files USING (file_id)
    WHERE id IS NOT NULL
)
SELECT domain, id, source_id, name, balance_zone, exported_at, file_id,
       bool_and(file_id IS NOT NULL) OVER (PARTITION BY domain, id) AS is_new
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY domain, id
    ORDER BY exported_at DESC NULLS LAST, received_at DESC NULLS LAST, file_id DESC, position DESC,
             source_id DESC NULLS LAST, name DESC NULLS LAST, balance_zone DESC NULLS LAST) = 1
