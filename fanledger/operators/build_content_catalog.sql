WITH p AS (SELECT id AS post_id, creator_id, CASE WHEN upper(trim(content_type)) IN ('VIDEO', 'TEXTO', 'IMAGEN') THEN upper(trim(content_type)) END AS kind FROM posts),
k AS (SELECT id, lower(left(regexp_replace(name, '^\s+|\s+$', '', 'g'), 30)) AS name_key FROM tags),
c AS (SELECT k.id, m.canonical_id FROM k JOIN (SELECT name_key, min(id) AS canonical_id FROM k WHERE name_key <> '' GROUP BY 1) m USING (name_key)),
g AS (SELECT post_id, list_sort(list(DISTINCT canonical_id)) AS tag_ids FROM post_tags JOIN c ON c.id = tag_id GROUP BY 1)
SELECT p.post_id, p.creator_id, p.kind,
  coalesce((kind = 'VIDEO' AND v.post_id IS NOT NULL) OR (kind = 'TEXTO' AND t.post_id IS NOT NULL) OR (kind = 'IMAGEN' AND i.post_id IS NOT NULL), false) AS has_content,
  (v.post_id IS NOT NULL AND kind IS DISTINCT FROM 'VIDEO')::INT + (t.post_id IS NOT NULL AND kind IS DISTINCT FROM 'TEXTO')::INT
    + (i.post_id IS NOT NULL AND kind IS DISTINCT FROM 'IMAGEN')::INT AS stray_rows,
  CASE WHEN kind = 'VIDEO' THEN v.duration_s END AS duration_s, CASE WHEN kind = 'VIDEO' THEN v.resolution END AS resolution,
  CASE WHEN kind = 'TEXTO' THEN t.free_summary END AS free_summary, CASE WHEN kind = 'IMAGEN' THEN i.width END AS width,
  CASE WHEN kind = 'IMAGEN' THEN i.height END AS height, CASE WHEN kind = 'IMAGEN' THEN i.alt_text END AS alt_text,
  coalesce(g.tag_ids, []) AS tag_ids
FROM p LEFT JOIN videos v USING (post_id) LEFT JOIN texts t USING (post_id) LEFT JOIN images i USING (post_id) LEFT JOIN g USING (post_id)
