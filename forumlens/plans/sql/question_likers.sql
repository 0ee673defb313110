WITH l AS (SELECT DISTINCT id, user_id, question_id FROM question_likes)
SELECT q.id AS key_id, u.id, u.f_name, u.l_name
FROM (SELECT DISTINCT id FROM questions) q
JOIN l ON l.question_id = q.id JOIN users u ON u.id = l.user_id
