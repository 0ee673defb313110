SELECT f.question_id AS key_id, u.id, u.f_name, u.l_name
FROM question_follows f JOIN users u ON u.id = f.user_id
WHERE f.question_id IN (SELECT id FROM question_saves WHERE id IS NOT NULL)
