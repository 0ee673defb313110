WITH f AS (
  SELECT 'users' AS table_name, id, 'id' AS column_name, 'repeated_id' AS violation FROM users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION SELECT 'questions', id, 'id', 'repeated_id' FROM questions WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION SELECT 'question_follows', id, 'id', 'repeated_id' FROM question_follows WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION SELECT 'question_likes', id, 'id', 'repeated_id' FROM question_likes WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION SELECT 'replies', id, 'id', 'repeated_id' FROM replies WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION SELECT 'users', id, 'id', 'null' FROM users WHERE id IS NULL
  UNION SELECT 'users', id, 'f_name', 'null' FROM users WHERE f_name IS NULL
  UNION SELECT 'users', id, 'l_name', 'null' FROM users WHERE l_name IS NULL
  UNION SELECT 'questions', id, 'id', 'null' FROM questions WHERE id IS NULL
  UNION SELECT 'questions', id, 'title', 'null' FROM questions WHERE title IS NULL
  UNION SELECT 'questions', id, 'body', 'null' FROM questions WHERE body IS NULL
  UNION SELECT 'questions', id, 'user_id', 'null' FROM questions WHERE user_id IS NULL
  UNION SELECT 'question_follows', id, 'id', 'null' FROM question_follows WHERE id IS NULL
  UNION SELECT 'question_follows', id, 'user_id', 'null' FROM question_follows WHERE user_id IS NULL
  UNION SELECT 'question_follows', id, 'question_id', 'null' FROM question_follows WHERE question_id IS NULL
  UNION SELECT 'question_likes', id, 'id', 'null' FROM question_likes WHERE id IS NULL
  UNION SELECT 'question_likes', id, 'user_id', 'null' FROM question_likes WHERE user_id IS NULL
  UNION SELECT 'question_likes', id, 'question_id', 'null' FROM question_likes WHERE question_id IS NULL
  UNION SELECT 'replies', id, 'id', 'null' FROM replies WHERE id IS NULL
  UNION SELECT 'replies', id, 'body', 'null' FROM replies WHERE body IS NULL
  UNION SELECT 'replies', id, 'question_id', 'null' FROM replies WHERE question_id IS NULL
  UNION SELECT 'replies', id, 'user_id', 'null' FROM replies WHERE user_id IS NULL
)
SELECT table_name, id, column_name, violation FROM f
