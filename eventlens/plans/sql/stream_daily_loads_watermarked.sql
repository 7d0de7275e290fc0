-- Daily loads kept under a per-file watermark: the largest load time of all
-- earlier files (by arrival, then name) minus one day.
WITH j AS (
  SELECT *, CASE WHEN coalesce(json_valid(line), false) THEN json_type(line) = 'OBJECT' ELSE false END AS is_object
  FROM event_log),
f AS (
  SELECT *,
    CASE WHEN is_object AND json_type(line, '$.event') = 'VARCHAR' THEN json_extract_string(line, '$.event') END AS event,
    CASE WHEN is_object AND json_type(line, '$.timestamp') = 'VARCHAR' THEN json_extract_string(line, '$.timestamp') END AS "timestamp",
    CASE WHEN is_object AND json_type(line, '$.device_type') = 'VARCHAR' THEN json_extract_string(line, '$.device_type') END AS device_type,
    CASE WHEN is_object AND json_type(line, '$.browser_version') = 'VARCHAR' THEN json_extract_string(line, '$.browser_version') END AS browser_version,
    CASE WHEN is_object AND json_type(line, '$.channel') = 'VARCHAR' THEN json_extract_string(line, '$.channel') END AS channel,
    CASE WHEN is_object AND json_type(line, '$.campaign') = 'VARCHAR' THEN json_extract_string(line, '$.campaign') END AS campaign,
    CASE WHEN NOT is_object THEN NULL
         WHEN json_type(line, '$.initiator_id') IN ('BIGINT', 'UBIGINT')
           THEN TRY_CAST(json_extract_string(line, '$.initiator_id') AS BIGINT)
         WHEN json_type(line, '$.initiator_id') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(line, '$.initiator_id'), '\s*[+-]?[0-9]+\s*')
           THEN TRY_CAST(regexp_extract(json_extract_string(line, '$.initiator_id'), '[+-]?[0-9]+') AS BIGINT)
    END AS initiator_id
  FROM j),
p AS (
  SELECT *,
    CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
      THEN try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S.%gZ') END AS utc_time
  FROM f),
q AS (
  SELECT *, utc_time AT TIME ZONE 'UTC' AS time, CAST(utc_time AS DATE) AS date FROM p),
loads AS (
  SELECT source_file, arrived_at, initiator_id, time, date FROM q
  WHERE is_object AND event = 'app_loaded' AND initiator_id IS NOT NULL AND time IS NOT NULL),
files AS (
  SELECT source_file, max(arrived_at) AS arrived_at FROM event_log GROUP BY source_file),
file_max AS (
  SELECT files.source_file, files.arrived_at, max(loads.time) AS max_time
  FROM files LEFT JOIN loads USING (source_file) GROUP BY files.source_file, files.arrived_at),
wm AS (
  SELECT source_file,
         max(max_time) OVER (ORDER BY arrived_at, source_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 1 DAY AS watermark
  FROM file_max)
SELECT loads.date, count(*) AS loads, count(DISTINCT loads.initiator_id) AS users
FROM loads JOIN wm USING (source_file)
WHERE wm.watermark IS NULL OR loads.time > wm.watermark
GROUP BY loads.date
