WITH l AS (SELECT DISTINCT id, user_id, question_id FROM question_likes),
k AS (SELECT DISTINCT id AS question_id FROM question_saves WHERE id IS NOT NULL)
SELECT k.question_id,
       CAST((SELECT count(*) FROM l JOIN users u ON u.id = l.user_id WHERE l.question_id = k.question_id) AS BIGINT) AS num_likes
FROM k
