WITH r AS (SELECT DISTINCT id, body, question_id, parent_id, user_id FROM replies)
SELECT u.id AS key_id, r.id, r.body, r.question_id, r.parent_id, r.user_id
FROM users u JOIN r ON r.user_id = u.id
