-- Every stored row with the legacy text and integer period keys.
WITH rows AS (
  SELECT 'registered' AS "table", initiator_id, time FROM registered
  UNION ALL SELECT 'app_loaded', initiator_id, time FROM app_loaded),
d AS (SELECT *, CAST(time AT TIME ZONE 'UTC' AS DATE) AS d FROM rows)
SELECT "table", initiator_id, time,
       CAST(year(d) AS VARCHAR) || '-' || CAST(weekofyear(d) AS VARCHAR) AS week_key,
       CAST(year(d + 7) AS VARCHAR) || '-' || CAST(weekofyear(d + 7) AS VARCHAR) AS next_week_key,
       CAST(year(d) AS VARCHAR) || '-' || CAST(month(d) AS VARCHAR) AS month_key,
       CAST(year(d + INTERVAL 1 MONTH) AS VARCHAR) || '-' || CAST(month(d + INTERVAL 1 MONTH) AS VARCHAR) AS next_month_key,
       CAST(year(d) AS INTEGER) AS year_key, CAST(year(d) + 1 AS INTEGER) AS next_year_key
FROM d
