-- Mean daily active users over active dates, monthly active users, and their ratio.
WITH base AS (
  SELECT date, initiator_id, CAST(date_trunc('month', date) AS DATE) AS month_start FROM app_loaded
  WHERE initiator_id IS NOT NULL AND date IS NOT NULL),
dau AS (SELECT month_start, date, count(DISTINCT initiator_id) AS dau FROM base GROUP BY 1, 2),
mau AS (SELECT month_start, count(DISTINCT initiator_id) AS mau FROM base GROUP BY 1)
SELECT mau.month_start, avg(dau.dau) AS avg_dau, mau.mau, avg(dau.dau) / mau.mau AS stickiness
FROM dau JOIN mau USING (month_start) GROUP BY mau.month_start, mau.mau
