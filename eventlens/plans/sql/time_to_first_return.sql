-- First load strictly after each user's first registration.
WITH first AS (
  SELECT initiator_id, min(time) AS registered_at FROM registered
  WHERE initiator_id IS NOT NULL AND time IS NOT NULL GROUP BY initiator_id),
ret AS (
  SELECT f.initiator_id, min(a.time) AS first_return_at FROM first f
  JOIN app_loaded a ON a.initiator_id = f.initiator_id AND a.time > f.registered_at
  GROUP BY f.initiator_id)
SELECT f.initiator_id, f.registered_at, r.first_return_at,
       epoch_ms(r.first_return_at) - epoch_ms(f.registered_at) AS ms_to_return
FROM first f LEFT JOIN ret r USING (initiator_id)
