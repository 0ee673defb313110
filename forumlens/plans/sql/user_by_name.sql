WITH wanted AS (
  SELECT f_name, l_name FROM users
  UNION SELECT lower(f_name), lower(l_name) FROM users
)
SELECT w.f_name, w.l_name, min(u.id) AS id
FROM wanted w JOIN users u ON u.f_name = w.f_name AND u.l_name = w.l_name
GROUP BY w.f_name, w.l_name
