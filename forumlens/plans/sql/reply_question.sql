WITH r AS (SELECT DISTINCT id AS key_id, question_id FROM replies),
q AS (SELECT DISTINCT id, title, body, user_id FROM questions)
SELECT r.key_id, q.id, q.title, q.body, q.user_id FROM r LEFT JOIN q ON q.id = r.question_id
