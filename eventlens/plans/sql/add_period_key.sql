-- Registrations with the first day of the next calendar week.
SELECT channel, event, time, initiator_id, date,
       CAST(date_trunc('week', CAST(time AT TIME ZONE 'UTC' AS DATE)) AS DATE) + 7 AS join_key
FROM registered
