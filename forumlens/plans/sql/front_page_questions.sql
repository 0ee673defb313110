WITH c AS (SELECT question_id AS id, count(*) AS num_likes FROM (SELECT DISTINCT id, question_id FROM question_likes) GROUP BY question_id),
p AS (SELECT * FROM c WHERE id IN (SELECT id FROM questions)),
r AS (SELECT *, row_number() OVER (ORDER BY num_likes DESC, id DESC) AS rank FROM p),
v AS (SELECT id, min((title, user_id)) AS t FROM questions GROUP BY id),
k AS (SELECT question_id, count(*) AS n FROM (SELECT DISTINCT id, question_id FROM replies) GROUP BY question_id)
SELECT CAST(r.rank AS BIGINT) AS rank, r.id, v.t[1] AS title, v.t[2] AS user_id,
       u.f_name AS author_f_name, u.l_name AS author_l_name,
       CAST(r.num_likes AS BIGINT) AS num_likes, CAST(coalesce(k.n, 0) AS BIGINT) AS num_replies
FROM r JOIN v ON v.id = r.id LEFT JOIN users u ON u.id = v.t[2] LEFT JOIN k ON k.question_id = r.id
WHERE r.rank <= 10
