-- Lines whose mended event is stored and whose mended time is valid, less those that the strict rules keep with a time.
WITH parsed AS ({parse_event_log}
), m AS (
  SELECT *, translate(trim(event, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name,
    regexp_extract("timestamp", '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$', ['day', 'clock', 'fraction', 'zone']) AS p
  FROM parsed
), z AS (
  SELECT *, CASE WHEN p.zone IN ('', 'Z') THEN 0 ELSE (p.zone[1] || '1')::INTEGER * (60 * p.zone[2:3]::INTEGER + p.zone[5:6]::INTEGER) END AS shift
  FROM m WHERE p.day <> '' AND NOT contains("timestamp", chr(10))
), t AS (
  SELECT *, (try_strptime(p.day || ' ' || p.clock, '%Y-%m-%d %H:%M:%S')
     + to_microseconds(rpad(p.fraction[2:], 6, '0')::BIGINT) - to_minutes(shift)) AT TIME ZONE 'UTC' AS mended
  FROM z WHERE p.clock < '24' AND abs(shift) <= 1080 AND (p.zone IN ('', 'Z') OR p.zone[5:6] < '60')
)
SELECT line_id, CASE WHEN name = 'registered' THEN channel END AS channel, CASE WHEN name = 'app_loaded' THEN device_type END AS device_type,
       name AS event, mended AS time, initiator_id, (mended AT TIME ZONE 'UTC')::DATE AS date
FROM t
WHERE name IN ('registered', 'app_loaded') AND initiator_id IS NOT NULL AND mended IS NOT NULL
  AND NOT (event IN ('registered', 'app_loaded') AND time IS NOT NULL)
