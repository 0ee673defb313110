SELECT question_id, CAST(count(*) AS BIGINT) AS num_likes
FROM (SELECT DISTINCT id, question_id FROM question_likes) GROUP BY question_id
