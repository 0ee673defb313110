WITH q AS (SELECT DISTINCT id, title, body, user_id FROM questions)
SELECT u.id AS key_id, q.id, q.title, q.body, q.user_id
FROM users u JOIN question_follows f ON f.user_id = u.id JOIN q ON q.id = f.question_id
