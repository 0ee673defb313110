WITH q AS (SELECT DISTINCT id, title, body, user_id FROM questions),
f AS (SELECT user_id, min(id) AS first_id FROM q WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT u.id AS key_id, q.id, q.title, q.body, q.user_id
FROM users u LEFT JOIN f ON f.user_id = u.id LEFT JOIN q ON q.id = f.first_id
