WITH stored AS (
  SELECT DISTINCT 'question_likes' AS table_name, id, user_id, question_id FROM question_likes
  UNION ALL SELECT DISTINCT 'question_follows', id, user_id, question_id FROM question_follows),
saved AS (
  SELECT DISTINCT 'question_likes' AS table_name, seq, id, user_id, question_id FROM like_saves WHERE user_id IS NOT NULL AND question_id IS NOT NULL
  UNION ALL SELECT DISTINCT 'question_follows', seq, id, user_id, question_id FROM follow_saves WHERE user_id IS NOT NULL AND question_id IS NOT NULL),
latest AS (
  SELECT table_name, id, arg_max(user_id, seq) AS u, arg_max(question_id, seq) AS q FROM saved WHERE id IS NOT NULL GROUP BY ALL),
top AS (SELECT table_name, max(id) AS m FROM stored GROUP BY table_name)
SELECT table_name, id, coalesce(u, user_id) AS user_id, coalesce(q, question_id) AS question_id FROM stored LEFT JOIN latest USING (table_name, id)
UNION ALL
SELECT table_name, coalesce(m, 0) + row_number() OVER (PARTITION BY table_name ORDER BY seq), user_id, question_id
FROM saved LEFT JOIN top USING (table_name) WHERE id IS NULL
