WITH r AS (SELECT DISTINCT id, body, question_id, parent_id, user_id FROM replies),
m AS (SELECT question_id, min(id) AS id FROM r GROUP BY question_id)
SELECT m.question_id, r.id, r.body, r.parent_id, r.user_id FROM m JOIN r ON r.id = m.id
