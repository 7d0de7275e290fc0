-- Users seen, and users who loaded in the week after a registration's week, up to the end of each week.
WITH r AS (
  SELECT DISTINCT initiator_id AS u, CAST(date_trunc('week', CAST(time AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS w
  FROM registered WHERE initiator_id IS NOT NULL AND time IS NOT NULL),
a AS (
  SELECT DISTINCT initiator_id AS u, CAST(date_trunc('week', CAST(time AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS w
  FROM app_loaded WHERE initiator_id IS NOT NULL AND time IS NOT NULL),
seen AS (SELECT u, min(w) AS w FROM (FROM r UNION ALL FROM a) GROUP BY u),
back AS (SELECT a.u, min(a.w) AS w FROM a JOIN r ON a.u = r.u AND a.w = r.w + 7 GROUP BY a.u),
ends AS (SELECT min(w) AS lo, max(w) AS hi FROM (FROM r UNION ALL FROM a)),
weeks AS (SELECT CAST(unnest(range(lo, hi + INTERVAL 1 DAY, INTERVAL 7 DAY)) AS DATE) AS week_start FROM ends WHERE lo IS NOT NULL),
sums AS (
  SELECT week_start, (SELECT count(*) FROM back WHERE w <= week_start) AS target, (SELECT count(*) FROM seen WHERE w <= week_start) AS total FROM weeks)
SELECT *, CAST((20000 * target + total) // (2 * total) AS DOUBLE) / 100 AS metric_pct FROM sums
