-- Next-calendar-week retention per campaign of raw-log registrations.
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
u AS (SELECT * FROM q WHERE is_object AND initiator_id IS NOT NULL AND time IS NOT NULL),
r AS (SELECT campaign, initiator_id AS u, CAST(date_trunc('week', date) AS DATE) + 7 AS due FROM u WHERE event = 'registered'),
lw AS (SELECT DISTINCT initiator_id AS u, CAST(date_trunc('week', date) AS DATE) AS w FROM u WHERE event = 'app_loaded'),
per AS (
  SELECT campaign, r.u, bool_or(lw.u IS NOT NULL) AS hit
  FROM r LEFT JOIN lw ON lw.u = r.u AND lw.w = r.due GROUP BY campaign, r.u)
SELECT campaign, count(*) AS users, count(*) FILTER (WHERE hit) AS retained,
       CASE WHEN count(*) > 0 THEN CAST((20000 * count(*) FILTER (WHERE hit) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END AS retention_pct
FROM per GROUP BY campaign
