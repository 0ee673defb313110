SELECT DISTINCT id, title, body, user_id FROM questions
WHERE id IN (SELECT id FROM question_saves WHERE id IS NOT NULL)
