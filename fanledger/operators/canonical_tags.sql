WITH ct AS (SELECT id AS tag_id, lower(substr(regexp_replace(name, '^\s+|\s+$', '', 'g'), 1, 30)) AS name_key FROM tags),
ctm AS (SELECT tag_id, name_key, min(tag_id) OVER (PARTITION BY name_key) AS canonical_id FROM ct WHERE length(name_key) > 0),
lk AS (SELECT DISTINCT pt.post_id, ctm.canonical_id AS tag_id FROM post_tags pt JOIN ctm ON ctm.tag_id = pt.tag_id WHERE pt.post_id IN (SELECT id FROM posts)) SELECT tag_id, name_key, canonical_id FROM ctm
