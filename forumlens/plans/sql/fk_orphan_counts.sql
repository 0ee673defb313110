WITH u AS (SELECT DISTINCT id FROM users WHERE id IS NOT NULL),
q AS (SELECT DISTINCT id FROM questions WHERE id IS NOT NULL),
r AS (SELECT DISTINCT id FROM replies WHERE id IS NOT NULL),
refs AS (
  SELECT 'questions' AS table_name, 'user_id' AS column_name, user_id AS v, user_id IN (SELECT id FROM u) AS found FROM (SELECT DISTINCT * FROM questions)
  UNION ALL SELECT 'question_follows', 'user_id', user_id, user_id IN (SELECT id FROM u) FROM (SELECT DISTINCT * FROM question_follows)
  UNION ALL SELECT 'question_likes', 'user_id', user_id, user_id IN (SELECT id FROM u) FROM (SELECT DISTINCT * FROM question_likes)
  UNION ALL SELECT 'replies', 'user_id', user_id, user_id IN (SELECT id FROM u) FROM (SELECT DISTINCT * FROM replies)
  UNION ALL SELECT 'question_follows', 'question_id', question_id, question_id IN (SELECT id FROM q) FROM (SELECT DISTINCT * FROM question_follows)
  UNION ALL SELECT 'question_likes', 'question_id', question_id, question_id IN (SELECT id FROM q) FROM (SELECT DISTINCT * FROM question_likes)
  UNION ALL SELECT 'replies', 'question_id', question_id, question_id IN (SELECT id FROM q) FROM (SELECT DISTINCT * FROM replies)
  UNION ALL SELECT 'replies', 'parent_id', parent_id, parent_id IN (SELECT id FROM r) FROM (SELECT DISTINCT * FROM replies)
)
SELECT table_name, column_name,
  CAST(count(*) FILTER (WHERE v IS NOT NULL AND NOT found) AS BIGINT) AS orphan_rows,
  CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS null_rows,
  CAST(count(DISTINCT v) FILTER (WHERE v IS NOT NULL AND NOT found) AS BIGINT) AS distinct_missing
FROM refs GROUP BY table_name, column_name
