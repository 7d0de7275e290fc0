-- Distinct users and loads per non-null date.
SELECT date, count(DISTINCT initiator_id) AS active_users, count(*) AS loads
FROM app_loaded WHERE date IS NOT NULL GROUP BY date
