SELECT file_id, kind, file_name, received_at, position, layout, header, fields
FROM delivered_files
JOIN delivered_lines USING (file_id)
WHERE status = 'ok' AND position > 0 AND len(fields) = len(header)
