-- Users retained into the next calendar week.
SELECT target AS users FROM (
WITH r AS (
  SELECT initiator_id AS u, CAST(time AT TIME ZONE 'UTC' AS DATE) AS d FROM registered
  WHERE initiator_id IS NOT NULL AND time IS NOT NULL),
a AS (
  SELECT initiator_id AS u, CAST(time AT TIME ZONE 'UTC' AS DATE) AS d FROM app_loaded
  WHERE initiator_id IS NOT NULL AND time IS NOT NULL),
t AS (
  SELECT count(DISTINCT r.u) AS n FROM r JOIN a ON r.u = a.u AND CAST(date_trunc('week', a.d) AS DATE) = CAST(date_trunc('week', r.d) AS DATE) + 7),
n AS (
  SELECT count(DISTINCT u) AS n FROM (
    SELECT initiator_id AS u FROM registered UNION ALL SELECT initiator_id FROM app_loaded)
  WHERE u IS NOT NULL)
SELECT 'week' AS period, t.n AS target, n.n AS total,
       CASE WHEN n.n > 0 THEN CAST((20000 * t.n + n.n) // (2 * n.n) AS DOUBLE) / 100 END AS metric_pct
FROM t, n)
