WITH a AS (
  SELECT user_id, created_at FROM question_likes l JOIN question_like_times t ON l.id = t.id
  UNION ALL SELECT user_id, created_at FROM question_follows f JOIN question_follow_times t ON f.id = t.id
  UNION ALL SELECT user_id, created_at FROM replies r JOIN reply_times t ON r.id = t.id),
w AS (SELECT DISTINCT user_id, date_trunc('week', created_at)::DATE AS week FROM a
      WHERE created_at IS NOT NULL AND user_id IN (SELECT id FROM users)),
c AS (SELECT user_id, MIN(week) AS cohort_week FROM w GROUP BY user_id),
s AS (SELECT cohort_week, COUNT(*) AS cohort_users FROM c GROUP BY cohort_week)
SELECT cohort_week, (week - cohort_week) // 7 AS weeks_later, COUNT(*) AS active_users, ANY_VALUE(cohort_users) AS cohort_users,
       COUNT(*) / ANY_VALUE(cohort_users) AS retention
FROM w JOIN c USING (user_id) JOIN s USING (cohort_week) GROUP BY cohort_week, week
