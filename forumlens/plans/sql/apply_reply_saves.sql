WITH s AS (SELECT DISTINCT * FROM reply_saves),
ok AS (SELECT * FROM s WHERE body IS NOT NULL AND question_id IS NOT NULL AND user_id IS NOT NULL),
upd AS (SELECT id, arg_max((body, question_id, parent_id, user_id), seq) AS t FROM ok WHERE id IN (SELECT id FROM replies) GROUP BY id),
ins AS (SELECT (SELECT coalesce(max(id), 0) FROM replies) + row_number() OVER (ORDER BY seq) AS id, body, question_id, parent_id, user_id FROM ok WHERE id IS NULL)
SELECT id, body, question_id, parent_id, user_id FROM (SELECT DISTINCT * FROM replies) WHERE id NOT IN (SELECT id FROM upd)
UNION ALL SELECT id, t[1], t[2], t[3], t[4] FROM upd
UNION ALL SELECT CAST(id AS BIGINT), body, question_id, parent_id, user_id FROM ins
