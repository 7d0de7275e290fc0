-- Next-week retention per device type of users' first load after their first registration.
WITH first AS (
  SELECT initiator_id AS u, min(time) AS first FROM registered WHERE initiator_id IS NOT NULL AND time IS NOT NULL GROUP BY ALL),
later AS (
  SELECT u, first, time, min(device_type) AS device_type FROM first JOIN app_loaded ON initiator_id = u AND time > first GROUP BY ALL),
grouped AS (SELECT * FROM later QUALIFY row_number() OVER (PARTITION BY u ORDER BY time) = 1),
flag AS (
  SELECT *, EXISTS (SELECT 1 FROM app_loaded WHERE initiator_id = u
    AND CAST(date_trunc('week', CAST(time AT TIME ZONE 'UTC' AS DATE)) AS DATE)
      = CAST(date_trunc('week', CAST(first AT TIME ZONE 'UTC' AS DATE)) AS DATE) + 7) AS hit
  FROM grouped)
SELECT device_type, count(*) AS users, count(*) FILTER (hit) AS retained,
       CAST((20000 * count(*) FILTER (hit) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS retention_pct
FROM flag GROUP BY device_type
