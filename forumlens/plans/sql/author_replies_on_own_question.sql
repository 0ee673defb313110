SELECT DISTINCT r.id AS reply_id, r.question_id, r.user_id, r.parent_id IS NULL AS is_root
FROM (SELECT DISTINCT id, question_id, parent_id, user_id FROM replies) r
JOIN questions q ON q.id = r.question_id AND q.user_id = r.user_id
