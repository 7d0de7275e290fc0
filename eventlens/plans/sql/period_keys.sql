-- This and next calendar period starts of every stored row.
WITH rows AS (
  SELECT 'registered' AS "table", initiator_id, time FROM registered
  UNION ALL SELECT 'app_loaded', initiator_id, time FROM app_loaded),
d AS (SELECT *, CAST(time AT TIME ZONE 'UTC' AS DATE) AS d FROM rows)
SELECT "table", initiator_id, time,
       CAST(date_trunc('week', d) AS DATE) AS week_start, CAST(date_trunc('week', d) AS DATE) + 7 AS next_week_start,
       CAST(date_trunc('month', d) AS DATE) AS month_start, CAST(date_trunc('month', d) + INTERVAL 1 MONTH AS DATE) AS next_month_start,
       CAST(date_trunc('year', d) AS DATE) AS year_start, CAST(date_trunc('year', d) + INTERVAL 1 YEAR AS DATE) AS next_year_start
FROM d
