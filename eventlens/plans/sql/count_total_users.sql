-- Users of either table.
SELECT all_users AS users FROM (
WITH r AS (SELECT DISTINCT initiator_id AS u FROM registered WHERE initiator_id IS NOT NULL),
a AS (SELECT DISTINCT initiator_id AS u FROM app_loaded WHERE initiator_id IS NOT NULL)
SELECT (SELECT count(*) FROM r) AS registered_users,
       (SELECT count(*) FROM a) AS loading_users,
       (SELECT count(*) FROM r JOIN a USING (u)) AS both_users,
       (SELECT count(*) FROM (SELECT u FROM r UNION SELECT u FROM a)) AS all_users)
