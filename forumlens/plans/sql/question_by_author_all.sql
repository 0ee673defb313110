WITH q AS (SELECT DISTINCT id, title, body, user_id FROM questions),
k AS (SELECT DISTINCT user_id AS key_id FROM question_saves WHERE user_id IS NOT NULL)
SELECT k.key_id, q.id, q.title, q.body, q.user_id FROM k JOIN q ON q.user_id = k.key_id
