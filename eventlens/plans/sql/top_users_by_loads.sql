-- The 100 users with most loads, ties by smaller id.
SELECT CAST(row_number() OVER (ORDER BY loads DESC, initiator_id) AS INTEGER) AS rank, initiator_id, loads, active_days
FROM (
  SELECT initiator_id, count(*) AS loads, count(DISTINCT date) AS active_days
  FROM app_loaded WHERE initiator_id IS NOT NULL GROUP BY initiator_id)
ORDER BY loads DESC, initiator_id LIMIT 100
