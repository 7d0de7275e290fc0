-- Daily loads by the loading user's registration state.
WITH first AS (
  SELECT initiator_id, CAST(min(time) AT TIME ZONE 'UTC' AS DATE) AS first_date FROM registered
  WHERE initiator_id IS NOT NULL AND time IS NOT NULL GROUP BY initiator_id),
loads AS (
  SELECT initiator_id, CAST(time AT TIME ZONE 'UTC' AS DATE) AS date FROM app_loaded WHERE initiator_id IS NOT NULL AND time IS NOT NULL)
SELECT loads.date,
       CASE WHEN first.first_date IS NULL THEN 'unregistered'
            WHEN loads.date < first.first_date THEN 'before_registration'
            WHEN loads.date = first.first_date THEN 'new'
            ELSE 'returning' END AS kind,
       count(*) AS loads, count(DISTINCT loads.initiator_id) AS users
FROM loads LEFT JOIN first USING (initiator_id) GROUP BY 1, 2
