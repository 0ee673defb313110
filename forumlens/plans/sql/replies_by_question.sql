SELECT DISTINCT id, body, question_id, parent_id, user_id FROM replies
WHERE question_id IN (SELECT question_id FROM reply_saves WHERE question_id IS NOT NULL)
