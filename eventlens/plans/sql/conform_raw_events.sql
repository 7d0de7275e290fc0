-- The seven raw fields as text.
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
    CASE WHEN is_object AND json_type(line, '$.initiator_id') <> 'NULL' THEN json_extract_string(line, '$.initiator_id') END AS initiator_id
  FROM j),
p AS (
  SELECT *,
    CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
      THEN try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S.%gZ') END AS utc_time
  FROM f),
q AS (
  SELECT *, utc_time AT TIME ZONE 'UTC' AS time, CAST(utc_time AS DATE) AS date FROM p)
SELECT initiator_id, "timestamp", event, device_type, browser_version, channel, campaign
FROM q WHERE is_object
