WITH chosen AS (SELECT DISTINCT domain, id, true AS is_selected FROM select_series),
settled AS (
    SELECT DISTINCT domain, id, delivery_start, true AS is_settled
    FROM reported_hours
    JOIN select_series USING (portfolio_id, balance_zone)
),
catalogs AS (
    SELECT 'market_prices_head' AS source, 'prices' AS domain, id, timestamp AS exported
    FROM market_prices_head
    UNION ALL
    SELECT 'portfolio_data_head', 'portfolio', id, timestamp FROM portfolio_data_head
),
classified AS (
    SELECT 'imbalance_extracts' AS source,
           CASE WHEN file_name NOT IN (SELECT file_name FROM revision_files) THEN 'other_file'
                WHEN $missing(den) THEN 'missing_time'
                WHEN delivery_day IS NULL THEN 'unreadable_time'
                WHEN NOT $in_window(delivery_start) THEN 'outside_window'
                WHEN $missing(systemova_odchylka_mwh) THEN 'missing_value'
                WHEN $read_number(systemova_odchylka_mwh) IS NULL THEN 'unreadable_value'
                ELSE 'accepted' END AS outcome
    FROM imbalance_extracts
    JOIN hourly_index USING (balance_zone, file_name, line_no)
    UNION ALL
    SELECT source,
           CASE WHEN $missing(exported) THEN 'missing_time'
                WHEN $read_time(exported) IS NULL THEN 'unreadable_time'
                WHEN is_selected THEN 'accepted'
                ELSE 'unselected' END
    FROM catalogs
    LEFT JOIN chosen USING (domain, id)
    UNION ALL
    SELECT if(domain = 'prices', 'market_prices_ts', 'portfolio_data_ts'),
           CASE WHEN $missing(time_text) THEN 'missing_time'
                WHEN delivery_start IS NULL THEN 'unreadable_time'
                WHEN is_selected IS NULL THEN 'unselected'
                WHEN NOT $in_window(delivery_start) THEN 'outside_window'
                WHEN $missing(value_text) THEN 'missing_value'
                WHEN value IS NULL THEN 'unreadable_value'
                WHEN domain = 'portfolio' AND is_settled IS NULL THEN 'unsettled'
                ELSE 'accepted' END
    FROM observation_cells
    LEFT JOIN chosen USING (domain, id)
    LEFT JOIN settled USING (domain, id, delivery_start)
    WHERE domain <> 'market'
)
SELECT source, outcome, count(*) AS n_rows, outcome = 'unreadable_time' AS blocking
FROM classified
GROUP BY source, outcome
