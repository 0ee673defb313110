WITH q AS (SELECT DISTINCT id, title, body, user_id FROM questions)
SELECT f.user_id AS key_id, q.id, q.title, q.body, q.user_id
FROM question_follows f JOIN q ON q.id = f.question_id
WHERE f.user_id IN (SELECT id FROM user_saves WHERE id IS NOT NULL)
