SELECT q.id AS key_id, u.id, u.f_name, u.l_name
FROM (SELECT DISTINCT id FROM questions) q
JOIN question_follows f ON f.question_id = q.id JOIN users u ON u.id = f.user_id
