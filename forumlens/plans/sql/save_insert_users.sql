WITH s AS (SELECT DISTINCT * FROM user_saves),
ok AS (SELECT * FROM s WHERE f_name IS NOT NULL AND l_name IS NOT NULL AND id IS NULL)
SELECT seq, CAST((SELECT coalesce(max(id), 0) FROM users) + row_number() OVER (ORDER BY seq) AS BIGINT) AS id, f_name, l_name FROM ok
