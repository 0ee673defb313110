WITH q AS (SELECT DISTINCT id, title, body, user_id FROM questions),
l AS (SELECT DISTINCT id, user_id, question_id FROM question_likes)
SELECT u.id AS key_id, q.id, q.title, q.body, q.user_id
FROM users u JOIN l ON l.user_id = u.id JOIN q ON q.id = l.question_id
