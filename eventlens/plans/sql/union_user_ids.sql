-- User ids of both tables, duplicates kept.
SELECT initiator_id FROM app_loaded UNION ALL SELECT initiator_id FROM registered
