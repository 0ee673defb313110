WITH
u AS (SELECT DISTINCT * FROM users), uq AS (SELECT * FROM u WHERE id IS NULL OR f_name IS NULL OR l_name IS NULL OR id IN (SELECT id FROM u GROUP BY id HAVING count(*) > 1)),
q AS (SELECT DISTINCT * FROM questions), qq AS (SELECT * FROM q WHERE id IS NULL OR title IS NULL OR body IS NULL OR user_id IS NULL OR id IN (SELECT id FROM q GROUP BY id HAVING count(*) > 1)),
f AS (SELECT DISTINCT * FROM question_follows), fq AS (SELECT * FROM f WHERE id IS NULL OR user_id IS NULL OR question_id IS NULL OR id IN (SELECT id FROM f GROUP BY id HAVING count(*) > 1)),
l AS (SELECT DISTINCT * FROM question_likes), lq AS (SELECT * FROM l WHERE id IS NULL OR user_id IS NULL OR question_id IS NULL OR id IN (SELECT id FROM l GROUP BY id HAVING count(*) > 1)),
r AS (SELECT DISTINCT * FROM replies), rq AS (SELECT * FROM r WHERE id IS NULL OR body IS NULL OR question_id IS NULL OR user_id IS NULL OR id IN (SELECT id FROM r GROUP BY id HAVING count(*) > 1)),
s AS (
  SELECT 'users' AS table_name, (SELECT count(*) FROM users) AS rows_read, (SELECT count(*) FROM u) AS kept, (SELECT count(*) FROM uq) AS quarantined
  UNION ALL SELECT 'questions', (SELECT count(*) FROM questions), (SELECT count(*) FROM q), (SELECT count(*) FROM qq)
  UNION ALL SELECT 'question_follows', (SELECT count(*) FROM question_follows), (SELECT count(*) FROM f), (SELECT count(*) FROM fq)
  UNION ALL SELECT 'question_likes', (SELECT count(*) FROM question_likes), (SELECT count(*) FROM l), (SELECT count(*) FROM lq)
  UNION ALL SELECT 'replies', (SELECT count(*) FROM replies), (SELECT count(*) FROM r), (SELECT count(*) FROM rq)
)
SELECT table_name, CAST(rows_read AS BIGINT) AS rows_read, CAST(rows_read - kept AS BIGINT) AS repeats_dropped,
       CAST(quarantined AS BIGINT) AS rows_quarantined, CAST(kept - quarantined AS BIGINT) AS rows_written
FROM s
