WITH f AS (SELECT DISTINCT question_id, user_id FROM question_follows WHERE user_id IS NOT NULL),
l AS (SELECT DISTINCT question_id, user_id FROM (SELECT DISTINCT id, question_id, user_id FROM question_likes) WHERE user_id IS NOT NULL),
c AS (SELECT f.question_id, count(*) AS followers, count(l.user_id) AS followers_who_like
      FROM f LEFT JOIN l ON l.question_id = f.question_id AND l.user_id = f.user_id GROUP BY f.question_id)
SELECT q.question_id, CAST(coalesce(c.followers, 0) AS BIGINT) AS followers,
       CAST(coalesce(c.followers_who_like, 0) AS BIGINT) AS followers_who_like,
       CAST(c.followers_who_like AS DOUBLE) / NULLIF(c.followers, 0) AS share
FROM (SELECT DISTINCT question_id FROM question_follows) q LEFT JOIN c ON c.question_id = q.question_id
