WITH r AS (SELECT DISTINCT r.id, r.question_id, r.user_id, t.created_at
           FROM replies r JOIN reply_times t ON r.id = t.id WHERE t.created_at IS NOT NULL),
     w AS (SELECT * FROM r WHERE created_at::DATE > (SELECT MAX(created_at)::DATE - 7 FROM r))
SELECT f.user_id, f.question_id, COUNT(*) AS new_replies, MAX(w.created_at) AS latest_reply_at
FROM (SELECT DISTINCT user_id, question_id FROM question_follows) f
JOIN w ON w.question_id = f.question_id AND w.user_id <> f.user_id
WHERE f.user_id IN (SELECT id FROM users) AND f.question_id IN (SELECT id FROM questions)
GROUP BY f.user_id, f.question_id
