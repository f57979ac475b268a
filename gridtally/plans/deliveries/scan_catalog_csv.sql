WITH cells AS (
    SELECT file_id, position,
           CASE kind WHEN 'market_data_head' THEN 'market'
                     WHEN 'market_prices_head' THEN 'prices'
                     WHEN 'portfolio_data_head' THEN 'portfolio' END AS domain,
           $cell(id) AS id, $cell(source_id) AS source_id, $cell(name) AS name,
           $cell(balance_zone) AS balance_zone, $cell(subzone) AS subzone, $cell(class) AS class,
           $cell(type) AS type, $cell(source) AS source, $cell(unit) AS unit,
           $cell(granularity) AS granularity, $cell(id_side) AS id_side,
           $cell(commodity) AS commodity, $cell(product_type) AS product_type,
           $cell(tenor) AS tenor, $cell(currency) AS currency,
           $cell(distribution_zone) AS distribution_zone,
           $cell(timestamp) AS time_text, $cell(portfolio_id) AS portfolio_text
    FROM delivered_records
)
SELECT * EXCLUDE (time_text, portfolio_text),
       $read_time(time_text) AS exported_at,
       if(regexp_full_match(portfolio_text, '[0-9]{1,18}'), try_cast(portfolio_text AS BIGINT), NULL)
           AS portfolio_id
FROM cells
WHERE domain IS NOT NULL
