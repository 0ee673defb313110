WITH RECURSIVE r AS (SELECT DISTINCT id, parent_id FROM replies),
t AS (SELECT id, id AS root_id, [id] AS path FROM r WHERE parent_id IS NULL
      UNION ALL SELECT r.id, t.root_id, list_append(t.path, r.id) FROM r JOIN t ON r.parent_id = t.id)
SELECT id, root_id, ROW_NUMBER() OVER (PARTITION BY root_id ORDER BY path) AS position, len(path) - 1 AS depth FROM t
