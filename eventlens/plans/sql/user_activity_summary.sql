-- One profile row per user of either table.
WITH r AS (
  SELECT initiator_id, count(*) AS registrations, min(time) AS first_registration FROM registered
  WHERE initiator_id IS NOT NULL GROUP BY initiator_id),
a AS (
  SELECT initiator_id, count(*) AS loads, min(time) AS first_load, max(time) AS last_load,
         count(DISTINCT date) AS active_days
  FROM app_loaded WHERE initiator_id IS NOT NULL GROUP BY initiator_id)
SELECT coalesce(r.initiator_id, a.initiator_id) AS initiator_id,
       coalesce(r.registrations, 0) AS registrations, r.first_registration,
       coalesce(a.loads, 0) AS loads, a.first_load, a.last_load, coalesce(a.active_days, 0) AS active_days
FROM r FULL OUTER JOIN a ON r.initiator_id = a.initiator_id
