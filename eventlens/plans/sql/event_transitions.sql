-- Each user's event and the one after it, if that comes within half an hour; lines of equal text count once.
WITH parsed AS ({parse_event_log}
), e AS (
  SELECT DISTINCT initiator_id, time, event, line FROM parsed JOIN event_log USING (line_id)
  WHERE initiator_id IS NOT NULL AND time IS NOT NULL AND event IS NOT NULL
), n AS (
  SELECT *, lead(time) OVER w AS next_time, lead(event) OVER w AS following FROM e WINDOW w AS (PARTITION BY initiator_id ORDER BY time, event)
), pairs AS (
  SELECT initiator_id, event, CASE WHEN epoch_ms(next_time) - epoch_ms(time) <= 1800000 THEN following END AS next_event FROM n
), counts AS (
  SELECT event, next_event, count(*) AS transitions, count(DISTINCT initiator_id) AS users FROM pairs GROUP BY event, next_event
), totals AS (SELECT event, count(*) AS total FROM pairs GROUP BY event)
SELECT event, next_event, transitions, users, CAST((20000 * transitions + total) // (2 * total) AS DOUBLE) / 100 AS share_pct
FROM counts JOIN totals USING (event)
