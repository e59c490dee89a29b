WITH k AS (SELECT id, lower(left(regexp_replace(name, '^\s+|\s+$', '', 'g'), 30)) AS name_key FROM tags),
f AS (
  SELECT id AS post_id, title AS field, true AS in_title FROM posts
  UNION ALL SELECT post_id, free_summary, false FROM texts JOIN posts p ON p.id = post_id WHERE upper(trim(content_type)) = 'TEXTO'
  UNION ALL SELECT post_id, alt_text, false FROM images JOIN posts p ON p.id = post_id WHERE upper(trim(content_type)) = 'IMAGEN'
  UNION ALL SELECT DISTINCT post_id, name_key, false FROM post_tags JOIN k ON k.id = tag_id),
w AS (SELECT post_id, in_title, lower(unnest(regexp_extract_all(field, '[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*'))) AS word
  FROM f JOIN posts p ON p.id = f.post_id WHERE published_at <= TIMESTAMP '2026-07-15')
SELECT word, post_id, count(*) AS occurrences, bool_or(in_title) AS in_title FROM w GROUP BY 1, 2
