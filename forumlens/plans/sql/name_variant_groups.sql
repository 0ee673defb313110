WITH f AS (SELECT id, f_name, l_name, lower(trim(nfc_normalize(f_name))) AS f_folded,
                  lower(trim(nfc_normalize(l_name))) AS l_folded FROM users)
SELECT f_folded, l_folded, CAST(count(DISTINCT (f_name, l_name)) AS BIGINT) AS stored_forms,
       CAST(count(*) AS BIGINT) AS users, min(id) AS min_user_id
FROM f GROUP BY f_folded, l_folded HAVING count(DISTINCT (f_name, l_name)) >= 2
