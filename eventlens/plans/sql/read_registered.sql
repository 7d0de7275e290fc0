-- All registrations.
SELECT channel, event, time, initiator_id, date FROM registered
