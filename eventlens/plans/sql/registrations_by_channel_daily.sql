-- Registrations and distinct users per (date, channel).
SELECT date, channel, count(*) AS registrations, count(DISTINCT initiator_id) AS users
FROM registered WHERE date IS NOT NULL GROUP BY date, channel
