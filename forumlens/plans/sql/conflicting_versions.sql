SELECT 'users' AS table_name, id, CAST(count(*) AS BIGINT) AS versions FROM (SELECT DISTINCT * FROM users) GROUP BY id HAVING count(*) >= 2
UNION ALL SELECT 'questions', id, CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM questions) GROUP BY id HAVING count(*) >= 2
UNION ALL SELECT 'question_follows', id, CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM question_follows) GROUP BY id HAVING count(*) >= 2
UNION ALL SELECT 'question_likes', id, CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM question_likes) GROUP BY id HAVING count(*) >= 2
UNION ALL SELECT 'replies', id, CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM replies) GROUP BY id HAVING count(*) >= 2
