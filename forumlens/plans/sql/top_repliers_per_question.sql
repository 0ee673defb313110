WITH c AS (SELECT question_id, user_id, count(*) AS num_replies
           FROM (SELECT DISTINCT id, question_id, user_id FROM replies) GROUP BY question_id, user_id),
r AS (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY num_replies DESC, user_id) AS rank FROM c)
SELECT question_id, user_id, CAST(num_replies AS BIGINT) AS num_replies, CAST(rank AS BIGINT) AS rank FROM r WHERE rank <= 3
