-- Next-month retention per first-registration month.
WITH first AS (
  SELECT initiator_id AS u, CAST(date_trunc('month', CAST(min(time) AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS cohort
  FROM registered WHERE initiator_id IS NOT NULL AND time IS NOT NULL GROUP BY initiator_id),
lm AS (
  SELECT DISTINCT initiator_id AS u, CAST(date_trunc('month', CAST(time AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS m FROM app_loaded
  WHERE initiator_id IS NOT NULL AND time IS NOT NULL),
flag AS (
  SELECT first.u, first.cohort,
         EXISTS (SELECT 1 FROM lm WHERE lm.u = first.u AND lm.m = CAST(first.cohort + INTERVAL 1 MONTH AS DATE)) AS hit
  FROM first)
SELECT cohort AS cohort_month, count(*) AS users, count(*) FILTER (WHERE hit) AS retained,
       CASE WHEN count(*) > 0 THEN CAST((20000 * count(*) FILTER (WHERE hit) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END AS retention_pct
FROM flag GROUP BY cohort
