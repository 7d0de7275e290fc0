-- Distinct users and loads per UTC calendar month.
SELECT CAST(date_trunc('month', CAST(time AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month_start,
       count(DISTINCT initiator_id) AS active_users, count(*) AS loads
FROM app_loaded WHERE time IS NOT NULL GROUP BY 1
