WITH l AS (SELECT DISTINCT id, user_id, question_id FROM question_likes),
n AS (SELECT question_id, count(*) AS n FROM l GROUP BY question_id),
a AS (SELECT DISTINCT id, user_id FROM questions WHERE user_id IS NOT NULL),
r AS (SELECT DISTINCT id, user_id FROM replies),
k AS (SELECT a.user_id, sum(n.n) AS likes, count(*) AS rated FROM a JOIN n ON n.question_id = a.id GROUP BY a.user_id)
SELECT u.id AS user_id,
  CAST((SELECT count(DISTINCT id) FROM a WHERE a.user_id = u.id) AS BIGINT) AS questions_asked,
  CAST((SELECT count(*) FROM r WHERE r.user_id = u.id) AS BIGINT) AS replies_written,
  CAST((SELECT count(*) FROM question_follows f WHERE f.user_id = u.id) AS BIGINT) AS follows_given,
  CAST((SELECT count(*) FROM l WHERE l.user_id = u.id) AS BIGINT) AS likes_given,
  CAST(coalesce(k.likes, 0) AS BIGINT) AS likes_received,
  CAST(k.likes AS DOUBLE) / NULLIF(k.rated, 0) AS average_karma
FROM users u LEFT JOIN k ON k.user_id = u.id
