WITH counted AS (
    SELECT file_id, kind, status,
           (SELECT count(*) FROM delivered_records AS r WHERE r.file_id = f.file_id) AS records,
           (SELECT count(*) FROM delivered_lines AS l WHERE l.file_id = f.file_id) AS lines,
           (SELECT min(o.file_id) FROM inbox_files AS o
            WHERE o.kind = f.kind AND o.content = f.content AND o.file_id < f.file_id) AS duplicate_of
    FROM delivered_files AS f
)
SELECT file_id, kind, status, records, if(status = 'ok', lines - 1 - records, 0) AS malformed,
       duplicate_of
FROM counted
