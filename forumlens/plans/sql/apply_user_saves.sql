WITH s AS (SELECT DISTINCT * FROM user_saves),
ok AS (SELECT * FROM s WHERE f_name IS NOT NULL AND l_name IS NOT NULL),
upd AS (SELECT id, arg_max((f_name, l_name), seq) AS t FROM ok WHERE id IN (SELECT id FROM users) GROUP BY id),
ins AS (SELECT (SELECT coalesce(max(id), 0) FROM users) + row_number() OVER (ORDER BY seq) AS id, f_name, l_name FROM ok WHERE id IS NULL)
SELECT id, f_name, l_name FROM (SELECT DISTINCT * FROM users) WHERE id NOT IN (SELECT id FROM upd)
UNION ALL SELECT id, t[1], t[2] FROM upd
UNION ALL SELECT CAST(id AS BIGINT), f_name, l_name FROM ins
