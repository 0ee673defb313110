WITH q AS (SELECT DISTINCT id, title, body, user_id FROM questions),
l AS (SELECT DISTINCT id, user_id, question_id FROM question_likes)
SELECT l.user_id AS key_id, q.id, q.title, q.body, q.user_id
FROM l JOIN q ON q.id = l.question_id
WHERE l.user_id IN (SELECT id FROM user_saves WHERE id IS NOT NULL)
