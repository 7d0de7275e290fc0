-- Next-calendar-week retention per registration channel.
WITH r AS (
  SELECT channel, initiator_id AS u, CAST(date_trunc('week', CAST(time AT TIME ZONE 'UTC' AS DATE)) AS DATE) + 7 AS due FROM registered
  WHERE initiator_id IS NOT NULL AND time IS NOT NULL),
lw AS (
  SELECT DISTINCT initiator_id AS u, CAST(date_trunc('week', CAST(time AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS w FROM app_loaded
  WHERE initiator_id IS NOT NULL AND time IS NOT NULL),
per AS (
  SELECT channel, r.u, bool_or(lw.u IS NOT NULL) AS hit
  FROM r LEFT JOIN lw ON lw.u = r.u AND lw.w = r.due GROUP BY channel, r.u)
SELECT channel, count(*) AS users, count(*) FILTER (WHERE hit) AS retained,
       CASE WHEN count(*) > 0 THEN CAST((20000 * count(*) FILTER (WHERE hit) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END AS retention_pct
FROM per GROUP BY channel
