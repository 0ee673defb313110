WITH l AS (SELECT DISTINCT id, user_id, question_id FROM question_likes),
n AS (SELECT question_id, count(*) AS n FROM l GROUP BY question_id),
a AS (SELECT DISTINCT id, user_id FROM questions WHERE user_id IS NOT NULL),
k AS (SELECT a.user_id, CAST(sum(n.n) AS DOUBLE) / count(*) AS average_karma FROM a JOIN n ON n.question_id = a.id GROUP BY a.user_id),
r AS (SELECT u.id AS user_id, u.f_name, u.l_name, k.average_karma,
             row_number() OVER (ORDER BY k.average_karma DESC, u.id) AS rank
      FROM users u JOIN k ON k.user_id = u.id)
SELECT CAST(rank AS BIGINT) AS rank, user_id, f_name, l_name, average_karma FROM r WHERE rank <= 10
