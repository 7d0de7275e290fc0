-- All app loads.
SELECT device_type, event, time, initiator_id, date FROM app_loaded
