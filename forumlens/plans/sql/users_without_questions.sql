SELECT id, f_name, l_name FROM users
WHERE id NOT IN (SELECT user_id FROM questions WHERE user_id IS NOT NULL)
