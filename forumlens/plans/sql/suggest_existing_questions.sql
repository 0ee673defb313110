WITH q AS (SELECT DISTINCT id, list_distinct(regexp_extract_all(lower(nfc_normalize(title)), '[\p{L}\p{M}\p{N}]+')) AS words FROM questions),
i AS (SELECT seq, list_distinct(regexp_extract_all(lower(nfc_normalize(title)), '[\p{L}\p{M}\p{N}]+')) AS words FROM question_imports),
p AS (SELECT seq, id, len(list_intersect(i.words, q.words)) AS n, len(i.words) + len(q.words) AS total
      FROM i JOIN q ON len(list_intersect(i.words, q.words)) > 0),
b AS (SELECT seq, id, MAX(n / (total - n)) AS similarity FROM p GROUP BY seq, id HAVING MAX(n / (total - n)) >= 0.5)
SELECT seq, ROW_NUMBER() OVER (PARTITION BY seq ORDER BY similarity DESC, id) AS rank, id AS question_id, similarity
FROM b QUALIFY rank <= 5
