WITH r AS (SELECT DISTINCT id, question_id, parent_id FROM replies)
SELECT c.id, c.question_id, c.parent_id, p.question_id AS parent_question_id
FROM r c JOIN r p ON p.id = c.parent_id WHERE p.question_id <> c.question_id
