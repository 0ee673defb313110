WITH q AS (SELECT DISTINCT id, title, body, user_id FROM questions),
k AS (SELECT DISTINCT user_id AS key_id FROM question_saves WHERE user_id IS NOT NULL),
f AS (SELECT k.key_id, min(q.id) AS id FROM k JOIN q ON q.user_id = k.key_id GROUP BY k.key_id)
SELECT f.key_id, q.id, q.title, q.body, q.user_id FROM f JOIN q ON q.id = f.id
