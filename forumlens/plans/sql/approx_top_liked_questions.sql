WITH c AS (SELECT question_id, count(*) AS n FROM (SELECT DISTINCT id, question_id FROM question_likes) GROUP BY question_id)
SELECT question_id, CAST(n AS BIGINT) AS approx_likes FROM c
WHERE n >= 0.001 * (SELECT sum(n) FROM c)
