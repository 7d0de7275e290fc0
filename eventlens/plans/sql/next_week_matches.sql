-- Every (load, registration) pair of a user with the load in the next calendar week.
WITH r AS (
  SELECT initiator_id AS u, time AS registered_at, channel, CAST(time AT TIME ZONE 'UTC' AS DATE) AS d FROM registered
  WHERE initiator_id IS NOT NULL AND time IS NOT NULL),
a AS (
  SELECT initiator_id AS u, time AS loaded_at, device_type, CAST(time AT TIME ZONE 'UTC' AS DATE) AS d FROM app_loaded
  WHERE initiator_id IS NOT NULL AND time IS NOT NULL)
SELECT a.u AS initiator_id, r.registered_at, a.loaded_at,
       CAST(date_trunc('week', a.d) AS DATE) AS week_start, a.device_type, r.channel
FROM r JOIN a ON r.u = a.u AND CAST(date_trunc('week', a.d) AS DATE) = CAST(date_trunc('week', r.d) AS DATE) + 7
