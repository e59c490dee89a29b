SELECT p.id AS post_id, 'missing_video' AS problem, p.content_type FROM posts p
WHERE upper(trim(p.content_type)) = 'VIDEO' AND NOT EXISTS (SELECT 1 FROM videos v WHERE v.post_id = p.id)
UNION
SELECT v.post_id, 'wrong_type', p.content_type FROM videos v JOIN posts p ON p.id = v.post_id WHERE upper(trim(p.content_type)) <> 'VIDEO'
UNION
SELECT v.post_id, 'orphan_video', NULL FROM videos v WHERE NOT EXISTS (SELECT 1 FROM posts p WHERE p.id = v.post_id)
