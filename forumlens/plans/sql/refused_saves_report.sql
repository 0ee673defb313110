WITH us AS (SELECT DISTINCT * FROM user_saves), qs AS (SELECT DISTINCT * FROM question_saves), rs AS (SELECT DISTINCT * FROM reply_saves)
SELECT 'user_saves' AS batch, seq, CASE WHEN f_name IS NULL OR l_name IS NULL THEN 'null_field' ELSE 'unknown_id' END AS reason
FROM us WHERE f_name IS NULL OR l_name IS NULL OR (id IS NOT NULL AND id NOT IN (SELECT id FROM users WHERE id IS NOT NULL))
UNION ALL
SELECT 'question_saves', seq, CASE WHEN title IS NULL OR body IS NULL OR user_id IS NULL THEN 'null_field' ELSE 'unknown_id' END
FROM qs WHERE title IS NULL OR body IS NULL OR user_id IS NULL OR (id IS NOT NULL AND id NOT IN (SELECT id FROM questions WHERE id IS NOT NULL))
UNION ALL
SELECT 'reply_saves', seq, CASE WHEN body IS NULL OR question_id IS NULL OR user_id IS NULL THEN 'null_field' ELSE 'unknown_id' END
FROM rs WHERE body IS NULL OR question_id IS NULL OR user_id IS NULL OR (id IS NOT NULL AND id NOT IN (SELECT id FROM replies WHERE id IS NOT NULL))
