WITH RECURSIVE
u AS (SELECT id, COUNT(*) = 1 AND BOOL_AND(f_name IS NOT NULL AND l_name IS NOT NULL) AS ok
      FROM (SELECT DISTINCT * FROM users) GROUP BY id),
q AS (SELECT id, MIN(user_id) AS user_id, COUNT(*) = 1 AND BOOL_AND(title IS NOT NULL AND body IS NOT NULL AND user_id IS NOT NULL) AS ok
      FROM (SELECT DISTINCT * FROM questions) GROUP BY id),
e AS (SELECT t, id, MIN(user_id) AS user_id, MIN(question_id) AS question_id,
             COUNT(*) = 1 AND BOOL_AND(user_id IS NOT NULL AND question_id IS NOT NULL) AS ok
      FROM (SELECT DISTINCT 'question_follows' AS t, * FROM question_follows
            UNION ALL SELECT DISTINCT 'question_likes', * FROM question_likes) GROUP BY t, id),
r AS (SELECT id, MIN(user_id) AS user_id, MIN(question_id) AS question_id, MIN(parent_id) AS parent_id,
             COUNT(*) = 1 AND BOOL_AND(body IS NOT NULL AND user_id IS NOT NULL AND question_id IS NOT NULL) AS ok
      FROM (SELECT DISTINCT * FROM replies) GROUP BY id),
ku AS (SELECT id FROM u WHERE ok),
kq AS (SELECT id FROM q WHERE ok AND user_id IN (FROM ku)),
own AS (SELECT id, parent_id FROM r WHERE ok AND user_id IN (FROM ku) AND question_id IN (FROM kq)),
lost AS (SELECT id FROM own WHERE parent_id NOT IN (SELECT id FROM own)
         UNION SELECT own.id FROM own JOIN lost ON own.parent_id = lost.id)
SELECT 'users' AS table_name, id, 'invalid' AS reason FROM u WHERE NOT ok
UNION ALL SELECT 'questions', id, IF(ok, 'reference', 'invalid') FROM q WHERE id NOT IN (FROM kq)
UNION ALL SELECT t, id, IF(ok, 'reference', 'invalid') FROM e
          WHERE NOT (ok AND user_id IN (FROM ku) AND question_id IN (FROM kq))
UNION ALL SELECT 'replies', id, IF(ok, 'reference', 'invalid') FROM r
          WHERE id NOT IN (SELECT id FROM own) OR id IN (FROM lost)
