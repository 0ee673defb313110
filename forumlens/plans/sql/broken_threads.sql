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
SELECT id, 'missing_parent' AS reason, blocker_id FROM miss UNION ALL SELECT id, 'loop', blocker_id FROM lp
