-- Users whose calendar-week and label-week retention flags differ.
WITH r AS (
  SELECT initiator_id AS u, CAST(time AT TIME ZONE 'UTC' AS DATE) AS d FROM registered
  WHERE initiator_id IS NOT NULL AND time IS NOT NULL),
a AS (
  SELECT initiator_id AS u, CAST(time AT TIME ZONE 'UTC' AS DATE) AS d FROM app_loaded
  WHERE initiator_id IS NOT NULL AND time IS NOT NULL),
users AS (
  SELECT DISTINCT initiator_id AS u FROM (
    SELECT initiator_id FROM registered UNION ALL SELECT initiator_id FROM app_loaded)
  WHERE initiator_id IS NOT NULL),
cal AS (SELECT DISTINCT r.u FROM r JOIN a ON r.u = a.u AND CAST(date_trunc('week', a.d) AS DATE) = CAST(date_trunc('week', r.d) AS DATE) + 7),
lab AS (SELECT DISTINCT r.u FROM r JOIN a ON r.u = a.u AND year(a.d) * 100 + weekofyear(a.d) = year(r.d + 7) * 100 + weekofyear(r.d + 7))
SELECT users.u AS initiator_id, cal.u IS NOT NULL AS calendar_retained, lab.u IS NOT NULL AS label_retained
FROM users LEFT JOIN cal ON users.u = cal.u LEFT JOIN lab ON users.u = lab.u
WHERE (cal.u IS NOT NULL) <> (lab.u IS NOT NULL)
