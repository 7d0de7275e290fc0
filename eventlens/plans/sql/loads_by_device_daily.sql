-- Loads and distinct users per (date, device_type).
SELECT date, device_type, count(*) AS loads, count(DISTINCT initiator_id) AS users
FROM app_loaded WHERE date IS NOT NULL GROUP BY date, device_type
