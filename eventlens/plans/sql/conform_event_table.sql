-- Both stored tables in their typed column order, stacked.
SELECT 'registered' AS "table", channel, CAST(NULL AS VARCHAR) AS device_type, event, time, initiator_id, date FROM registered
UNION ALL
SELECT 'app_loaded', NULL, device_type, event, time, initiator_id, date FROM app_loaded
