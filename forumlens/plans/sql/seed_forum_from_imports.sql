WITH a AS (SELECT f_name, min(id) AS user_id FROM users GROUP BY f_name),
qi AS (SELECT i.seq, i.title, i.body, a.user_id FROM question_imports i LEFT JOIN a ON a.f_name = i.author_f_name),
qn AS (SELECT title, body, user_id, (SELECT coalesce(max(id), 0) FROM questions) + row_number() OVER (ORDER BY seq) AS id
       FROM qi WHERE user_id IS NOT NULL),
q2 AS (SELECT id, title, body FROM questions UNION ALL SELECT id, title, body FROM qn),
t AS (SELECT title, min(id) AS qid FROM q2 GROUP BY title),
b AS (SELECT body, min(id) AS qid FROM q2 GROUP BY body),
ri AS (SELECT i.seq, t.qid, a.user_id FROM reply_imports i
       LEFT JOIN t ON t.title = i.question_title LEFT JOIN a ON a.f_name = i.author_f_name),
ei AS (SELECT i.seq, i.kind, a.user_id, CASE WHEN i.question_title IS NOT NULL THEN t.qid ELSE b.qid END AS qid
       FROM edge_imports i LEFT JOIN a ON a.f_name = i.user_f_name
       LEFT JOIN t ON t.title = i.question_title LEFT JOIN b ON b.body = i.question_body)
SELECT 'questions' AS table_name, CAST(count(*) FILTER (WHERE user_id IS NOT NULL) AS BIGINT) AS rows_added,
       CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS rows_refused FROM qi
UNION ALL SELECT 'replies', CAST(count(*) FILTER (WHERE qid IS NOT NULL AND user_id IS NOT NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE qid IS NULL OR user_id IS NULL) AS BIGINT) FROM ri
UNION ALL SELECT 'question_follows', CAST(count(*) FILTER (WHERE qid IS NOT NULL AND user_id IS NOT NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE qid IS NULL OR user_id IS NULL) AS BIGINT) FROM ei WHERE kind = 'follow'
UNION ALL SELECT 'question_likes', CAST(count(*) FILTER (WHERE qid IS NOT NULL AND user_id IS NOT NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE qid IS NULL OR user_id IS NULL) AS BIGINT) FROM ei WHERE kind = 'like'
UNION ALL SELECT 'invalid_kind', CAST(0 AS BIGINT), CAST(count(*) AS BIGINT) FROM ei WHERE kind NOT IN ('follow', 'like')
