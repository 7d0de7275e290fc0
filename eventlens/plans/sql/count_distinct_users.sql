-- Distinct user ids over both tables.
SELECT count(DISTINCT initiator_id) AS users FROM (SELECT initiator_id FROM app_loaded UNION ALL SELECT initiator_id FROM registered)
