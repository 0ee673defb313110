WITH RECURSIVE r AS (SELECT DISTINCT id, parent_id, question_id, user_id FROM replies),
walk(id, cur, hops) AS (
  SELECT id, id, 0 FROM r
  UNION ALL
  SELECT w.id, r.parent_id, w.hops + 1 FROM walk w JOIN r ON r.id = w.cur
  WHERE r.parent_id IS NOT NULL AND w.hops <= (SELECT count(*) FROM r)
),
okc AS (SELECT w.id, w.cur AS root_id, w.hops AS depth FROM walk w JOIN r ON r.id = w.cur WHERE r.parent_id IS NULL),
miss AS (SELECT w.id, min(w.cur) AS blocker_id FROM walk w WHERE w.cur NOT IN (SELECT id FROM r) GROUP BY w.id),
cyc AS (SELECT DISTINCT w.cur AS node FROM walk w WHERE w.hops > 0 AND w.cur = w.id),
lp AS (SELECT w.id, min(w.cur) AS blocker_id FROM walk w WHERE w.cur IN (SELECT node FROM cyc)
       AND w.id NOT IN (SELECT id FROM okc) AND w.id NOT IN (SELECT id FROM miss) GROUP BY w.id)
, t AS (SELECT okc.root_id, rt.question_id, rt.user_id AS root_user_id, count(*) AS num_replies,
              count(DISTINCT r.user_id) AS num_users, max(okc.depth) AS max_depth
       FROM okc JOIN r ON r.id = okc.id JOIN r rt ON rt.id = okc.root_id GROUP BY okc.root_id, rt.question_id, rt.user_id),
k AS (SELECT *, row_number() OVER (ORDER BY num_replies DESC, root_id) AS rank FROM t)
SELECT CAST(k.rank AS BIGINT) AS rank, k.root_id, k.question_id,
       (SELECT min(title) FROM questions q WHERE q.id = k.question_id) AS title,
       k.root_user_id, u.f_name AS author_f_name, u.l_name AS author_l_name,
       CAST(k.num_replies AS BIGINT) AS num_replies, CAST(k.num_users AS BIGINT) AS num_users,
       CAST(k.max_depth AS BIGINT) AS max_depth
FROM k LEFT JOIN users u ON u.id = k.root_user_id WHERE k.rank <= 10
