SELECT 'follow' AS kind, user_id, question_id, CAST(count(DISTINCT id) AS BIGINT) AS edges, min(id) AS min_edge_id
FROM question_follows WHERE user_id IS NOT NULL GROUP BY user_id, question_id HAVING count(DISTINCT id) >= 2
UNION ALL
SELECT 'like', user_id, question_id, CAST(count(DISTINCT id) AS BIGINT), min(id)
FROM question_likes WHERE user_id IS NOT NULL GROUP BY user_id, question_id HAVING count(DISTINCT id) >= 2
