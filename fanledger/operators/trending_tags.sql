WITH pt AS (SELECT DISTINCT post_id, tag_id FROM post_tags)
SELECT lower(rtrim(t.name)) AS name_key, count(*) AS posts FROM pt JOIN posts p ON p.id = pt.post_id JOIN tags t ON t.id = pt.tag_id
WHERE p.published_at >= TIMESTAMP '2026-06-15 00:00:00' GROUP BY 1 ORDER BY posts DESC, name_key LIMIT 3
