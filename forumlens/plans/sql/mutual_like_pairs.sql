WITH g AS (
  SELECT l.user_id AS liker, q.user_id AS author, COUNT(*) AS n
  FROM (SELECT DISTINCT id, user_id, question_id FROM question_likes) l
  JOIN (SELECT DISTINCT id, user_id FROM questions) q ON l.question_id = q.id
  GROUP BY l.user_id, q.user_id HAVING COUNT(*) >= 3)
SELECT a.liker AS user_a, a.author AS user_b, a.n AS likes_a_to_b, b.n AS likes_b_to_a
FROM g a JOIN g b ON a.liker = b.author AND a.author = b.liker WHERE a.liker < a.author
