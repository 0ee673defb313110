WITH l AS (SELECT DISTINCT id, question_id FROM question_likes),
r AS (SELECT DISTINCT id, question_id, parent_id, user_id FROM replies)
SELECT q.id AS question_id,
  CAST((SELECT count(*) FROM question_follows f WHERE f.question_id = q.id) AS BIGINT) AS num_follows,
  CAST((SELECT count(*) FROM l WHERE l.question_id = q.id) AS BIGINT) AS num_likes,
  CAST((SELECT count(*) FROM r WHERE r.question_id = q.id) AS BIGINT) AS num_replies,
  CAST((SELECT count(DISTINCT user_id) FROM r WHERE r.question_id = q.id) AS BIGINT) AS num_repliers,
  CAST((SELECT count(*) FROM r WHERE r.question_id = q.id AND r.parent_id IS NULL) AS BIGINT) AS num_threads
FROM (SELECT DISTINCT id FROM questions WHERE id IS NOT NULL) q
