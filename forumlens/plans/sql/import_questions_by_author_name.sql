WITH a AS (SELECT f_name, min(id) AS user_id FROM users GROUP BY f_name),
ok AS (SELECT i.seq, i.title, i.body, a.user_id FROM question_imports i JOIN a ON a.f_name = i.author_f_name)
SELECT seq, CAST((SELECT coalesce(max(id), 0) FROM questions) + row_number() OVER (ORDER BY seq) AS BIGINT) AS id,
       title, body, user_id FROM ok
