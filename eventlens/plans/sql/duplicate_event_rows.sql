-- (user, time) pairs stored more than once per table.
SELECT 'registered' AS "table", initiator_id, time, count(*) AS copies,
       count(DISTINCT (channel, event, time, initiator_id, date)) AS distinct_rows
FROM registered WHERE initiator_id IS NOT NULL AND time IS NOT NULL
GROUP BY initiator_id, time HAVING count(*) >= 2
UNION ALL
SELECT 'app_loaded', initiator_id, time, count(*),
       count(DISTINCT (device_type, event, time, initiator_id, date))
FROM app_loaded WHERE initiator_id IS NOT NULL AND time IS NOT NULL
GROUP BY initiator_id, time HAVING count(*) >= 2
