-- Each user's events of all types, lines of equal text once, cut where half an hour passes without one.
WITH parsed AS ({parse_event_log}
), e AS (
  SELECT DISTINCT initiator_id, time, event, line FROM parsed JOIN event_log USING (line_id)
  WHERE initiator_id IS NOT NULL AND time IS NOT NULL
), gaps AS (
  SELECT *, coalesce(epoch_ms(time) - epoch_ms(lag(time) OVER (PARTITION BY initiator_id ORDER BY time)) > 1800000, true) AS opens FROM e
), numbered AS (
  SELECT *, sum(opens::INTEGER) OVER (PARTITION BY initiator_id ORDER BY time RANGE UNBOUNDED PRECEDING) AS number FROM gaps
)
SELECT initiator_id, min(time) AS session_start, max(time) AS session_end, count(*) AS events,
       count(*) FILTER (event = 'app_loaded') AS app_loads
FROM numbered GROUP BY initiator_id, number
