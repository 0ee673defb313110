SELECT 'users' AS table_name, id, CAST(count(*) AS BIGINT) AS copies FROM users GROUP BY id, f_name, l_name HAVING count(*) >= 2
UNION ALL SELECT 'questions', id, CAST(count(*) AS BIGINT) FROM questions GROUP BY id, title, body, user_id HAVING count(*) >= 2
UNION ALL SELECT 'question_follows', id, CAST(count(*) AS BIGINT) FROM question_follows GROUP BY id, user_id, question_id HAVING count(*) >= 2
UNION ALL SELECT 'question_likes', id, CAST(count(*) AS BIGINT) FROM question_likes GROUP BY id, user_id, question_id HAVING count(*) >= 2
UNION ALL SELECT 'replies', id, CAST(count(*) AS BIGINT) FROM replies GROUP BY id, body, question_id, parent_id, user_id HAVING count(*) >= 2
