WITH layouts (kind, needed) AS (
    VALUES ('imbalance_extracts', 'den hodina systemova_odchylka_mwh'),
           ('market_data_head',
            'id source_id name balance_zone subzone class type source unit granularity'),
           ('market_data_ts', 'id delivery_start value'),
           ('market_prices_head', 'id source_id name balance_zone source timestamp id_side '
                                  || 'commodity product_type tenor currency'),
           ('market_prices_ts', 'id delivery_start value'),
           ('portfolio_data_head', 'id source_id name commodity balance_zone distribution_zone '
                                   || 'type timestamp granularity unit portfolio_id'),
           ('portfolio_data_ts', 'id delivery_datetime value')
)
SELECT inbox_files.*, fields AS header,
       CASE WHEN needed IS NULL THEN 'unknown_kind'
            WHEN position IS NULL THEN 'empty'
            WHEN list_sort([name FOR name IN fields IF list_contains(split(needed, ' '), name)])
                 = list_sort(split(needed, ' ')) THEN 'ok'
            ELSE 'bad_header' END AS status,
       split(needed, ' ') AS layout
FROM inbox_files
LEFT JOIN layouts USING (kind)
LEFT JOIN (SELECT * FROM delivered_lines WHERE position = 0) USING (file_id)
