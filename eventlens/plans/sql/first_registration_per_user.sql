-- Earliest registration per user, with the smallest channel among rows at that time.
WITH per_user AS (
  SELECT initiator_id, min(time) AS registered_at, count(*) AS rows FROM registered
  WHERE initiator_id IS NOT NULL GROUP BY initiator_id)
SELECT p.initiator_id, p.registered_at,
       (SELECT min(r.channel) FROM registered r
        WHERE r.initiator_id = p.initiator_id
          AND (r.time = p.registered_at OR (p.registered_at IS NULL))) AS channel,
       p.rows
FROM per_user p
