WITH r AS (SELECT DISTINCT id AS key_id, user_id FROM questions)
SELECT r.key_id, u.id, u.f_name, u.l_name FROM r LEFT JOIN users u ON u.id = r.user_id
