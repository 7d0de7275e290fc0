-- Registrations written partitioned by date and read back.
SELECT channel, event, time, initiator_id, date FROM registered
