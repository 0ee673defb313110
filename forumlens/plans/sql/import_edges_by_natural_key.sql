WITH a AS (SELECT f_name, min(id) AS user_id FROM users GROUP BY f_name),
t AS (SELECT title, min(id) AS qid FROM questions GROUP BY title),
b AS (SELECT body, min(id) AS qid FROM questions GROUP BY body),
r AS (SELECT i.seq, i.kind, a.user_id,
             CASE WHEN i.question_title IS NOT NULL THEN t.qid ELSE b.qid END AS question_id
      FROM edge_imports i LEFT JOIN a ON a.f_name = i.user_f_name
      LEFT JOIN t ON t.title = i.question_title LEFT JOIN b ON b.body = i.question_body),
ok AS (SELECT * FROM r WHERE kind IN ('follow', 'like') AND user_id IS NOT NULL AND question_id IS NOT NULL)
SELECT seq, kind,
  CAST(CASE WHEN kind = 'follow' THEN (SELECT coalesce(max(id), 0) FROM question_follows)
            ELSE (SELECT coalesce(max(id), 0) FROM question_likes) END
       + row_number() OVER (PARTITION BY kind ORDER BY seq) AS BIGINT) AS id,
  user_id, question_id
FROM ok
