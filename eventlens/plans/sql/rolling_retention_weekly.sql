-- Share of registered users loading on or after the Monday after their first week.
WITH first AS (
  SELECT initiator_id AS u, CAST(date_trunc('week', CAST(min(time) AT TIME ZONE 'UTC' AS DATE)) AS DATE) + 7 AS due
  FROM registered WHERE initiator_id IS NOT NULL AND time IS NOT NULL GROUP BY initiator_id),
flag AS (
  SELECT u, EXISTS (SELECT 1 FROM app_loaded a WHERE a.initiator_id = first.u AND a.time IS NOT NULL
                    AND CAST(a.time AT TIME ZONE 'UTC' AS DATE) >= first.due) AS hit
  FROM first)
SELECT count(*) AS users, count(*) FILTER (WHERE hit) AS returned,
       CASE WHEN count(*) > 0 THEN CAST((20000 * count(*) FILTER (WHERE hit) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END AS returned_pct
FROM flag
