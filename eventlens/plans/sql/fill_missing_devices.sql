-- Log lines with their device type, or else the one that their user last reported in the log or by an app load.
WITH parsed AS MATERIALIZED ({parse_event_log}
), reports AS (
  SELECT initiator_id, time AS reported_at, min(device_type) AS reported FROM (
    SELECT initiator_id, time, device_type FROM parsed UNION ALL SELECT initiator_id, time, device_type FROM app_loaded)
  WHERE initiator_id IS NOT NULL AND time IS NOT NULL AND device_type IS NOT NULL GROUP BY ALL
)
SELECT p.line_id, p.event, p.initiator_id, p.time, coalesce(p.device_type, r.reported) AS device_type,
       CASE WHEN p.device_type IS NULL THEN r.reported_at END AS reported_at
FROM parsed p ASOF LEFT JOIN reports r ON p.initiator_id = r.initiator_id AND p.time >= r.reported_at
