-- Loading users with no registration row.
SELECT initiator_id, count(*) AS loads, min(time) AS first_load, max(time) AS last_load
FROM app_loaded WHERE initiator_id IS NOT NULL
  AND initiator_id NOT IN (SELECT initiator_id FROM registered WHERE initiator_id IS NOT NULL)
GROUP BY initiator_id
