-- Share of each first-registration-week cohort active in each of the next 12 weeks.
WITH first AS (
  SELECT initiator_id AS u, CAST(date_trunc('week', CAST(min(time) AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS cohort
  FROM registered WHERE initiator_id IS NOT NULL AND time IS NOT NULL GROUP BY initiator_id),
lw AS (
  SELECT DISTINCT initiator_id AS u, CAST(date_trunc('week', CAST(time AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS w FROM app_loaded
  WHERE initiator_id IS NOT NULL AND time IS NOT NULL),
sizes AS (SELECT cohort, count(*) AS users FROM first GROUP BY cohort),
grid AS (SELECT cohort, users, CAST(k AS INTEGER) AS weeks_after FROM sizes, range(1, 13) t(k)),
act AS (
  SELECT first.cohort, CAST((lw.w - first.cohort) / 7 AS INTEGER) AS weeks_after, count(DISTINCT first.u) AS active
  FROM first JOIN lw ON lw.u = first.u AND lw.w > first.cohort AND lw.w <= first.cohort + 84
  GROUP BY 1, 2)
SELECT grid.cohort AS cohort_week, grid.weeks_after, grid.users, coalesce(act.active, 0) AS active,
       CASE WHEN grid.users > 0 THEN CAST((20000 * coalesce(act.active, 0) + grid.users) // (2 * grid.users) AS DOUBLE) / 100 END AS active_pct
FROM grid LEFT JOIN act ON grid.cohort = act.cohort AND grid.weeks_after = act.weeks_after
