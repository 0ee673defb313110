WITH s AS (SELECT DISTINCT user_id, question_id FROM (SELECT DISTINCT id, user_id, question_id FROM question_likes) WHERE user_id IS NOT NULL)
SELECT a.question_id AS question_a, b.question_id AS question_b, CAST(count(*) AS BIGINT) AS common_likers
FROM s a JOIN s b ON a.user_id = b.user_id AND a.question_id < b.question_id
GROUP BY 1, 2 HAVING count(*) >= 5
