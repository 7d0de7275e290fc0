-- App loads written, registered in the catalog and read by name.
SELECT device_type, event, time, initiator_id, date FROM app_loaded
