-- Next-week retention per weekday of users' first registration, 1 for Monday.
WITH first AS (
  SELECT initiator_id AS u, min(time) AS first FROM registered WHERE initiator_id IS NOT NULL AND time IS NOT NULL GROUP BY ALL),
grouped AS (SELECT *, CAST(isodow(CAST(first AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS weekday FROM first),
flag AS (
  SELECT *, EXISTS (SELECT 1 FROM app_loaded WHERE initiator_id = u
    AND CAST(date_trunc('week', CAST(time AT TIME ZONE 'UTC' AS DATE)) AS DATE)
      = CAST(date_trunc('week', CAST(first AT TIME ZONE 'UTC' AS DATE)) AS DATE) + 7) AS hit
  FROM grouped)
SELECT weekday, count(*) AS users, count(*) FILTER (hit) AS retained,
       CAST((20000 * count(*) FILTER (hit) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS retention_pct
FROM flag GROUP BY weekday
