-- Distinct users and loads per Monday-start UTC week.
SELECT CAST(date_trunc('week', CAST(time AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS week_start,
       count(DISTINCT initiator_id) AS active_users, count(*) AS loads
FROM app_loaded WHERE time IS NOT NULL GROUP BY 1
