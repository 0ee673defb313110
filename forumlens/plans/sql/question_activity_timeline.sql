WITH a AS (
  SELECT DISTINCT 'l' AS kind, l.id, question_id, created_at::DATE AS day FROM question_likes l JOIN question_like_times t ON l.id = t.id
  UNION ALL
  SELECT DISTINCT 'f', f.id, question_id, created_at::DATE FROM question_follows f JOIN question_follow_times t ON f.id = t.id
  UNION ALL
  SELECT DISTINCT 'r', r.id, question_id, created_at::DATE FROM replies r JOIN reply_times t ON r.id = t.id)
SELECT question_id, day, COUNT(*) FILTER (kind = 'l') AS likes, COUNT(*) FILTER (kind = 'f') AS follows,
       COUNT(*) FILTER (kind = 'r') AS replies
FROM a WHERE day IS NOT NULL GROUP BY question_id, day
