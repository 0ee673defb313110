WITH l AS (SELECT DISTINCT id, user_id, question_id FROM question_likes)
SELECT l.question_id AS key_id, u.id, u.f_name, u.l_name
FROM l JOIN users u ON u.id = l.user_id
WHERE l.question_id IN (SELECT id FROM question_saves WHERE id IS NOT NULL)
