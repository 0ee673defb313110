WITH r AS (SELECT DISTINCT id, body, question_id, parent_id, user_id FROM replies)
SELECT p.id AS key_id, c.id, c.body, c.question_id, c.parent_id, c.user_id
FROM r p JOIN r c ON c.parent_id = p.id
