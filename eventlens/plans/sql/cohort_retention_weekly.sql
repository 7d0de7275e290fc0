-- Next-week retention per first-registration week.
WITH first AS (
  SELECT initiator_id AS u, CAST(date_trunc('week', CAST(min(time) AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS cohort
  FROM registered WHERE initiator_id IS NOT NULL AND time IS NOT NULL GROUP BY initiator_id),
lw AS (
  SELECT DISTINCT initiator_id AS u, CAST(date_trunc('week', CAST(time AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS w FROM app_loaded
  WHERE initiator_id IS NOT NULL AND time IS NOT NULL),
flag AS (
  SELECT first.u, first.cohort, EXISTS (SELECT 1 FROM lw WHERE lw.u = first.u AND lw.w = first.cohort + 7) AS hit
  FROM first)
SELECT cohort AS cohort_week, count(*) AS users, count(*) FILTER (WHERE hit) AS retained,
       CASE WHEN count(*) > 0 THEN CAST((20000 * count(*) FILTER (WHERE hit) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END AS retention_pct
FROM flag GROUP BY cohort
