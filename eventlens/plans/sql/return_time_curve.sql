-- Share of users back by each day since registration; users not seen again count up to the last time in the tables.
WITH returns AS ({time_to_first_return}
), last AS (SELECT max(time) AS last FROM (SELECT time FROM registered UNION ALL SELECT time FROM app_loaded)),
users AS (
  SELECT (epoch_us(coalesce(first_return_at, last)) - epoch_us(registered_at)) // 86400000000 AS day, first_return_at IS NOT NULL AS back FROM returns, last),
days AS (SELECT unnest(range(0, (SELECT max(day) + 1 FROM users))) AS day),
counts AS (
  SELECT days.day, (SELECT count(*) FROM users u WHERE u.day >= days.day) AS at_risk,
         (SELECT count(*) FROM users u WHERE u.day = days.day AND back) AS returned FROM days)
SELECT CAST(day AS INTEGER) AS day, at_risk, returned, 1 - product(1 - returned / at_risk) OVER (ORDER BY day) AS returned_share FROM counts
