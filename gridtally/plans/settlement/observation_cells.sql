WITH cells AS (
    SELECT 'market' AS domain, id, delivery_start AS time_text, value AS value_text,
           CAST(NULL AS TIMESTAMP) AS loaded_at
    FROM market_data_ts
    UNION ALL
    SELECT 'prices', id, delivery_start, value, NULL FROM market_prices_ts
    UNION ALL
    SELECT 'portfolio', id, delivery_datetime, value, $utc(loaded_at) FROM portfolio_data_ts
)
SELECT *,
       $read_time(time_text) AS delivery_start,
       if(domain = 'prices', $read_price(value_text), $read_number(value_text)) AS value
FROM cells
