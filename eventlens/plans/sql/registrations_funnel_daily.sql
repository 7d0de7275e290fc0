-- Per first-registration date: users, same-day loaders, loaders within seven days.
WITH first AS (
  SELECT initiator_id, min(time) AS first FROM registered
  WHERE initiator_id IS NOT NULL AND time IS NOT NULL GROUP BY initiator_id),
per AS (
  SELECT f.initiator_id, f.first,
         bool_or(CAST(a.time AT TIME ZONE 'UTC' AS DATE) = CAST(f.first AT TIME ZONE 'UTC' AS DATE)) AS same_day,
         count(a.time) > 0 AS within
  FROM first f LEFT JOIN app_loaded a
    ON a.initiator_id = f.initiator_id AND a.time > f.first AND a.time <= f.first + INTERVAL 7 DAY
  GROUP BY f.initiator_id, f.first)
SELECT CAST(first AT TIME ZONE 'UTC' AS DATE) AS date, count(*) AS users,
       count(*) FILTER (WHERE same_day) AS loaded_same_day,
       count(*) FILTER (WHERE within) AS loaded_within_7_days
FROM per GROUP BY 1
