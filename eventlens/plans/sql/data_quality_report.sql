-- Row, null, repeat and user counts per table, and cross-table registration checks.
WITH fr AS (SELECT initiator_id, min(time) AS t FROM registered WHERE initiator_id IS NOT NULL AND time IS NOT NULL GROUP BY initiator_id),
fl AS (SELECT initiator_id, min(time) AS t FROM app_loaded WHERE initiator_id IS NOT NULL AND time IS NOT NULL GROUP BY initiator_id)
SELECT 'registered' AS "table", 'rows' AS "check", count(*) AS value FROM registered
UNION ALL SELECT 'registered', 'null_id', count(*) FILTER (WHERE initiator_id IS NULL) FROM registered
UNION ALL SELECT 'registered', 'null_time', count(*) FILTER (WHERE time IS NULL) FROM registered
UNION ALL SELECT 'registered', 'repeated_rows', count(*) - (SELECT count(*) FROM (SELECT DISTINCT channel, event, time, initiator_id, date FROM registered)) FROM registered
UNION ALL SELECT 'registered', 'users', count(DISTINCT initiator_id) FROM registered
UNION ALL SELECT 'registered', 'repeated_user_time', count(*) - count(DISTINCT (initiator_id, time)) FROM registered WHERE initiator_id IS NOT NULL AND time IS NOT NULL
UNION ALL
SELECT 'app_loaded' AS "table", 'rows' AS "check", count(*) AS value FROM app_loaded
UNION ALL SELECT 'app_loaded', 'null_id', count(*) FILTER (WHERE initiator_id IS NULL) FROM app_loaded
UNION ALL SELECT 'app_loaded', 'null_time', count(*) FILTER (WHERE time IS NULL) FROM app_loaded
UNION ALL SELECT 'app_loaded', 'repeated_rows', count(*) - (SELECT count(*) FROM (SELECT DISTINCT device_type, event, time, initiator_id, date FROM app_loaded)) FROM app_loaded
UNION ALL SELECT 'app_loaded', 'users', count(DISTINCT initiator_id) FROM app_loaded
UNION ALL SELECT 'app_loaded', 'repeated_user_time', count(*) - count(DISTINCT (initiator_id, time)) FROM app_loaded WHERE initiator_id IS NOT NULL AND time IS NOT NULL
UNION ALL SELECT 'registered', 'multi_registration_users', count(*) FROM (
  SELECT initiator_id FROM registered WHERE initiator_id IS NOT NULL AND time IS NOT NULL
  GROUP BY initiator_id HAVING count(DISTINCT time) >= 2)
UNION ALL SELECT 'app_loaded', 'users_without_registration', count(DISTINCT initiator_id) FROM app_loaded
  WHERE initiator_id IS NOT NULL AND initiator_id NOT IN (SELECT initiator_id FROM registered WHERE initiator_id IS NOT NULL)
UNION ALL SELECT 'app_loaded', 'users_loading_before_registration', count(*) FROM fl JOIN fr USING (initiator_id) WHERE fl.t < fr.t
