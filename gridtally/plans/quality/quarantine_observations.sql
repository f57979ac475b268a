WITH catalogued AS (
    SELECT 'market' AS domain, id, true AS known FROM market_data_head
    UNION SELECT 'prices', id, true FROM market_prices_head
    UNION SELECT 'portfolio', id, true FROM portfolio_data_head
)
SELECT domain, id, time_text, value_text,
       CASE WHEN id IS NULL THEN 'no_id'
            WHEN delivery_start IS NULL THEN 'bad_time'
            WHEN $missing(value_text) THEN 'missing_value'
            WHEN value IS NULL THEN 'bad_value'
            WHEN known IS NULL THEN 'unknown_series'
            WHEN NOT $full_hour(delivery_start) THEN 'off_hour' END AS reason,
       count(*) AS copies
FROM observation_cells
LEFT JOIN catalogued USING (domain, id)
WHERE reason IS NOT NULL
GROUP BY ALL
