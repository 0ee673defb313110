WITH fresh AS (
  SELECT DISTINCT 'users' AS table_name, seq FROM user_saves WHERE id IS NULL AND f_name IS NOT NULL AND l_name IS NOT NULL
  UNION ALL SELECT DISTINCT 'questions', seq FROM question_saves WHERE id IS NULL AND title IS NOT NULL AND body IS NOT NULL AND user_id IS NOT NULL
  UNION ALL SELECT DISTINCT 'replies', seq FROM reply_saves WHERE id IS NULL AND body IS NOT NULL AND question_id IS NOT NULL AND user_id IS NOT NULL
  UNION ALL SELECT DISTINCT 'question_follows', seq FROM follow_saves WHERE id IS NULL AND user_id IS NOT NULL AND question_id IS NOT NULL
  UNION ALL SELECT DISTINCT 'question_likes', seq FROM like_saves WHERE id IS NULL AND user_id IS NOT NULL AND question_id IS NOT NULL),
top AS (
  SELECT 'users' AS table_name, max(id) AS m FROM users UNION ALL SELECT 'questions', max(id) FROM questions
  UNION ALL SELECT 'replies', max(id) FROM replies UNION ALL SELECT 'question_follows', max(id) FROM question_follows
  UNION ALL SELECT 'question_likes', max(id) FROM question_likes)
SELECT table_name, seq, coalesce(m, 0) + row_number() OVER (PARTITION BY table_name ORDER BY seq) AS id FROM fresh JOIN top USING (table_name)
