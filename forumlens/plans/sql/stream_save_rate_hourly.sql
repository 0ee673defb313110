WITH s AS (SELECT DISTINCT seq, id, saved_at FROM reply_saves),
m AS (SELECT *, max(saved_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS bar FROM s)
SELECT date_trunc('hour', timezone('UTC', saved_at)) AS window_start, CAST(count(*) AS BIGINT) AS saves,
       CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS inserts,
       CAST(count(*) FILTER (WHERE id IS NOT NULL) AS BIGINT) AS updates
FROM m WHERE bar IS NULL OR saved_at >= bar - INTERVAL 1 HOUR GROUP BY 1
