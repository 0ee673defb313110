WITH l AS (SELECT DISTINCT id, user_id, question_id FROM question_likes),
n AS (SELECT question_id, count(*) AS n FROM l GROUP BY question_id),
a AS (SELECT DISTINCT id, user_id FROM questions WHERE user_id IS NOT NULL),
k AS (SELECT a.user_id, sum(n.n) AS likes, count(*) AS rated FROM a JOIN n ON n.question_id = a.id GROUP BY a.user_id)
SELECT u.id AS user_id, CAST(k.likes AS DOUBLE) / NULLIF(k.rated, 0) AS average_karma
FROM users u LEFT JOIN k ON k.user_id = u.id
