SELECT id, title, body, user_id FROM questions
