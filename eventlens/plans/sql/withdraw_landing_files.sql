-- Rows that the ingest stores from all landing files but those withdrawn.
WITH all_lines AS (FROM event_log),
kept AS (
  WITH event_log AS (SELECT * FROM all_lines WHERE NOT coalesce(starts_with(source_file, '/landing/client-events/2024-12-24/'), false))
  SELECT * FROM ({ingest_event_log}))
SELECT * FROM kept
