-- Position 0 is the header. A line with broken quoting has no fields.
WITH files AS (
    SELECT file_id,
           if(kind IN ('imbalance_extracts', 'portfolio_data_ts'), ';', ',') AS separator,
           '("([^"]|"")*"|[^"' || separator || ']*)' || separator AS field,
           [line FOR line IN regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n')
                 IF line <> ''] AS lines
    FROM inbox_files
),
numbered AS (
    SELECT file_id, separator, field, generate_subscripts(lines, 1) - 1 AS position,
           unnest(lines) AS line
    FROM files
)
SELECT file_id, position,
       if(regexp_full_match(line || separator, '(' || field || ')+'),
          [if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
           FOR cell IN regexp_extract_all(line || separator, field, 1)],
          NULL) AS fields
FROM numbered
