WITH l AS (SELECT DISTINCT id, user_id, question_id FROM question_likes)
SELECT q.id AS question_id,
       CAST((SELECT count(*) FROM l JOIN users u ON u.id = l.user_id WHERE l.question_id = q.id) AS BIGINT) AS num_likes
FROM (SELECT DISTINCT id FROM questions) q
