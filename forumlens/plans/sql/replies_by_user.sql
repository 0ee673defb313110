SELECT DISTINCT id, body, question_id, parent_id, user_id FROM replies
WHERE user_id IN (SELECT user_id FROM reply_saves WHERE user_id IS NOT NULL)
