WITH RECURSIVE r AS (SELECT DISTINCT id, parent_id, user_id FROM replies),
e AS (SELECT DISTINCT c.user_id AS a, p.user_id AS b FROM r c JOIN r p ON p.id = c.parent_id),
u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
reach(node, other) AS (SELECT a, b FROM u UNION SELECT reach.node, u.b FROM reach JOIN u ON u.a = reach.other),
comp AS (SELECT node, least(node, min(other)) AS component_id FROM reach GROUP BY node)
SELECT node AS user_id, component_id, CAST(count(*) OVER (PARTITION BY component_id) AS BIGINT) AS component_size FROM comp
