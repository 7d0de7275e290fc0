-- Users with two or more distinct registration times.
SELECT initiator_id, count(DISTINCT time) AS registrations, count(*) AS rows,
       min(time) AS first_time, max(time) AS last_time
FROM registered WHERE initiator_id IS NOT NULL GROUP BY initiator_id
HAVING count(DISTINCT time) >= 2
