SELECT DISTINCT seq, id, f_name, l_name, timezone('UTC', saved_at) AS saved_at FROM user_saves
