WITH r AS (SELECT DISTINCT id, parent_id, user_id FROM replies)
SELECT c.user_id AS from_user, p.user_id AS to_user, CAST(count(*) AS BIGINT) AS num_replies
FROM r c JOIN r p ON p.id = c.parent_id GROUP BY 1, 2
