-- New users with and without each action of their registration week, and those of them who loaded the app in the next.
WITH parsed AS ({parse_event_log}
), e AS (
  SELECT initiator_id AS u, event, time AT TIME ZONE 'UTC' AS t FROM parsed WHERE initiator_id IS NOT NULL AND time IS NOT NULL
), f AS (SELECT u, min(t) AS first, date_trunc('week', min(t)) AS w FROM e WHERE event = 'registered' GROUP BY u),
r AS (
  SELECT *, EXISTS (SELECT 1 FROM e WHERE e.u = f.u AND event = 'app_loaded' AND t >= w + INTERVAL 7 DAY AND t < w + INTERVAL 14 DAY) AS back FROM f
), did AS (
  SELECT DISTINCT u, event AS action FROM e JOIN f USING (u)
  WHERE event IS NOT NULL AND event <> 'registered' AND t >= first AND t < w + INTERVAL 7 DAY
), c AS (
  SELECT action, count(*) FILTER (d.u IS NOT NULL) AS users_with, count(*) FILTER (d.u IS NOT NULL AND back) AS retained_with,
         count(*) FILTER (d.u IS NULL) AS users_without, count(*) FILTER (d.u IS NULL AND back) AS retained_without
  FROM (SELECT DISTINCT action FROM did) CROSS JOIN r LEFT JOIN did d USING (u, action) GROUP BY action
)
SELECT action, users_with, retained_with,
       CASE WHEN users_with > 0 THEN floor((20000 * retained_with + users_with) / (2 * users_with)) / 100 END AS pct_with,
       users_without, retained_without,
       CASE WHEN users_without > 0 THEN floor((20000 * retained_without + users_without) / (2 * users_without)) / 100 END AS pct_without
FROM c
