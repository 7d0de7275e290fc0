-- Registration-side user ids.
SELECT initiator_id AS registered_id FROM registered
