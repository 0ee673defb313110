SELECT DISTINCT l.id AS like_id, l.user_id, l.question_id
FROM (SELECT DISTINCT id, user_id, question_id FROM question_likes) l
JOIN questions q ON q.id = l.question_id AND q.user_id = l.user_id
