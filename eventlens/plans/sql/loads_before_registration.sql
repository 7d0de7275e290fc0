-- Users whose first load precedes their first registration.
WITH f AS (
  SELECT initiator_id, min(time) AS first_registration FROM registered
  WHERE initiator_id IS NOT NULL AND time IS NOT NULL GROUP BY initiator_id)
SELECT a.initiator_id, min(a.time) AS first_load, f.first_registration,
       count(*) FILTER (WHERE a.time < f.first_registration) AS early_loads
FROM app_loaded a JOIN f USING (initiator_id)
WHERE a.time IS NOT NULL
GROUP BY a.initiator_id, f.first_registration
HAVING min(a.time) < f.first_registration
