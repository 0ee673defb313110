WITH s AS (SELECT DISTINCT * FROM question_saves),
ok AS (SELECT * FROM s WHERE title IS NOT NULL AND body IS NOT NULL AND user_id IS NOT NULL),
upd AS (SELECT id, arg_max((title, body, user_id), seq) AS t FROM ok WHERE id IN (SELECT id FROM questions) GROUP BY id),
ins AS (SELECT (SELECT coalesce(max(id), 0) FROM questions) + row_number() OVER (ORDER BY seq) AS id, title, body, user_id FROM ok WHERE id IS NULL)
SELECT id, title, body, user_id FROM (SELECT DISTINCT * FROM questions) WHERE id NOT IN (SELECT id FROM upd)
UNION ALL SELECT id, t[1], t[2], t[3] FROM upd
UNION ALL SELECT CAST(id AS BIGINT), title, body, user_id FROM ins
