SELECT f_name, l_name, CAST(count(*) AS BIGINT) AS users, min(id) AS chosen_id
FROM users GROUP BY f_name, l_name HAVING count(*) >= 2
