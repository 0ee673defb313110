WITH r AS (SELECT DISTINCT id, body, question_id, parent_id, user_id FROM replies)
SELECT q.id AS key_id, r.id, r.body, r.question_id, r.parent_id, r.user_id
FROM (SELECT DISTINCT id FROM questions) q JOIN r ON r.question_id = q.id
