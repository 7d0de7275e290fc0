-- The first delivery of each distinct line text.
SELECT DISTINCT ON (line) line_id, source_file, line_no, arrived_at, line
FROM event_log ORDER BY line, arrived_at, source_file, line_no
