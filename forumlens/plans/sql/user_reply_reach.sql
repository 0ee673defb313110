WITH r AS (SELECT DISTINCT id, parent_id, user_id FROM replies),
e AS (SELECT c.user_id AS a, p.user_id AS b FROM r c JOIN r p ON p.id = c.parent_id),
u AS (SELECT a AS user_id FROM e UNION SELECT b FROM e)
SELECT u.user_id,
  CAST((SELECT count(*) FROM e WHERE e.a = u.user_id) AS BIGINT) AS replies_sent,
  CAST((SELECT count(*) FROM e WHERE e.b = u.user_id) AS BIGINT) AS replies_received,
  CAST((SELECT count(DISTINCT b) FROM e WHERE e.a = u.user_id) AS BIGINT) AS users_answered,
  CAST((SELECT count(DISTINCT a) FROM e WHERE e.b = u.user_id) AS BIGINT) AS answered_by
FROM u
