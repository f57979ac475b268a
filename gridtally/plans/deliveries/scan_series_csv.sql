WITH cells AS (
    SELECT file_id, position,
           CASE kind WHEN 'market_data_ts' THEN 'market'
                     WHEN 'market_prices_ts' THEN 'prices'
                     WHEN 'portfolio_data_ts' THEN 'portfolio' END AS domain,
           $cell(id) AS id,
           if(domain = 'portfolio', $cell(delivery_datetime), $cell(delivery_start)) AS time_text,
           $cell(value) AS value_text
    FROM delivered_records
)
SELECT file_id, position, domain, id,
       $read_time(time_text) AS delivery_start,
       if(domain = 'prices', $read_price(value_text), $read_number(value_text)) AS value
FROM cells
WHERE domain IS NOT NULL
