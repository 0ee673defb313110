SELECT id AS question_id, min(user_id) AS user_id FROM questions
WHERE id NOT IN (SELECT question_id FROM replies WHERE question_id IS NOT NULL)
GROUP BY id
