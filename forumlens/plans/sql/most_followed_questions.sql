WITH c AS (SELECT question_id AS id, count(*) AS num_follows FROM question_follows GROUP BY question_id),
p AS (SELECT * FROM c WHERE id IN (SELECT id FROM questions)),
r AS (SELECT *, row_number() OVER (ORDER BY num_follows, id) AS rank FROM p),
v AS (SELECT id, min((title, body, user_id)) AS t FROM questions GROUP BY id)
SELECT CAST(r.rank AS BIGINT) AS rank, r.id, v.t[1] AS title, v.t[2] AS body, v.t[3] AS user_id, CAST(r.num_follows AS BIGINT) AS num_follows
FROM r JOIN v ON v.id = r.id WHERE r.rank <= 10
