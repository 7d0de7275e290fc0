-- Active users of each week, by their activity before it; every week between the first and the last.
WITH a AS (
  SELECT DISTINCT initiator_id AS u, date_trunc('week', time AT TIME ZONE 'UTC')::DATE AS w
  FROM app_loaded WHERE initiator_id IS NOT NULL AND time IS NOT NULL
), firsts AS (SELECT u, min(w) AS first FROM a GROUP BY u),
weeks AS (SELECT unnest(generate_series(min(w), max(w), INTERVAL 7 DAY))::DATE AS w FROM a),
here AS (
  SELECT w, count(*) AS active, count(*) FILTER (w = first) AS new_users,
         count(*) FILTER (EXISTS (SELECT 1 FROM a b WHERE b.u = a.u AND b.w = a.w - 7)) AS retained
  FROM a JOIN firsts USING (u) GROUP BY w
), gone AS (
  SELECT w + 7 AS w, count(*) AS churned FROM a
  WHERE NOT EXISTS (SELECT 1 FROM a b WHERE b.u = a.u AND b.w = a.w + 7) GROUP BY w
)
SELECT w AS week_start, coalesce(active, 0) AS active, coalesce(new_users, 0) AS new_users, coalesce(retained, 0) AS retained,
       coalesce(active - new_users - retained, 0) AS resurrected, coalesce(churned, 0) AS churned
FROM weeks LEFT JOIN here USING (w) LEFT JOIN gone USING (w)
