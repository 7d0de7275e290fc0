-- The printed retention line for week, month and year.
WITH r AS (
  SELECT initiator_id AS u, CAST(time AT TIME ZONE 'UTC' AS DATE) AS d FROM registered
  WHERE initiator_id IS NOT NULL AND time IS NOT NULL),
a AS (
  SELECT initiator_id AS u, CAST(time AT TIME ZONE 'UTC' AS DATE) AS d FROM app_loaded
  WHERE initiator_id IS NOT NULL AND time IS NOT NULL),
n AS (
  SELECT count(DISTINCT u) AS n FROM (
    SELECT initiator_id AS u FROM registered UNION ALL SELECT initiator_id FROM app_loaded)
  WHERE u IS NOT NULL),
t AS (
  SELECT 'week' AS period, count(DISTINCT r.u) AS n FROM r JOIN a ON r.u = a.u AND CAST(date_trunc('week', a.d) AS DATE) = CAST(date_trunc('week', r.d) AS DATE) + 7
  UNION ALL
  SELECT 'month', count(DISTINCT r.u) FROM r JOIN a ON r.u = a.u AND CAST(date_trunc('month', a.d) AS DATE) = CAST(date_trunc('month', r.d) + INTERVAL 1 MONTH AS DATE)
  UNION ALL
  SELECT 'year', count(DISTINCT r.u) FROM r JOIN a ON r.u = a.u AND year(a.d) = year(r.d) + 1)
SELECT t.period,
       'target: ' || CAST(t.n AS VARCHAR) || '.0 / total: ' || CAST(n.n AS VARCHAR) || '.0'
       || CASE WHEN n.n > 0 THEN ' = metric: '
            || CAST(CAST((20000 * t.n + n.n) // (2 * n.n) AS DECIMAL(38, 0)) / 100 AS DECIMAL(38, 2))
            || ' %' ELSE '' END AS summary
FROM t, n
