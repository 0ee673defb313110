WITH a AS (SELECT f_name, min(id) AS user_id FROM users GROUP BY f_name),
t AS (SELECT title, min(id) AS question_id FROM questions GROUP BY title),
ok AS (SELECT i.seq, i.body, i.parent_body, t.question_id, a.user_id
       FROM reply_imports i JOIN t ON t.title = i.question_title JOIN a ON a.f_name = i.author_f_name),
n AS (SELECT *, CAST((SELECT coalesce(max(id), 0) FROM replies) + row_number() OVER (ORDER BY seq) AS BIGINT) AS id FROM ok),
pool AS (SELECT id, body, -1 AS seq FROM replies UNION ALL SELECT id, body, seq FROM n)
SELECT n.seq, n.id, n.body, n.question_id,
       (SELECT min(p.id) FROM pool p WHERE p.body = n.parent_body AND (p.seq = -1 OR p.seq < n.seq)) AS parent_id,
       n.user_id
FROM n
