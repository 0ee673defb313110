WITH r AS (SELECT DISTINCT id, body, question_id, parent_id, user_id FROM replies)
SELECT c.id AS key_id, p.id, p.body, p.question_id, p.parent_id, p.user_id
FROM r c LEFT JOIN r p ON p.id = c.parent_id
