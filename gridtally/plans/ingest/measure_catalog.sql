WITH types AS (
    SELECT DISTINCT balance_zone, unnest([label, 'current']) AS type
    FROM imbalance_extracts
    JOIN revision_files USING (file_name)
),
series AS (SELECT *, unnest((SELECT list(source_id) FROM measure_names)) AS source_id FROM types)
SELECT md5(name || balance_zone || balance_zone || type || balance_zone || 'H') AS id,
       source_id, name, balance_zone, balance_zone AS subzone, '' AS class, type,
       balance_zone AS source, unit, 'H' AS granularity
FROM series
JOIN measure_names USING (source_id)
