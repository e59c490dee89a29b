WITH ct AS (SELECT id AS tag_id, lower(substr(regexp_replace(name, '^\s+|\s+$', '', 'g'), 1, 30)) AS name_key FROM tags),
ctm AS (SELECT tag_id, name_key, min(tag_id) OVER (PARTITION BY name_key) AS canonical_id FROM ct WHERE length(name_key) > 0),
lk AS (SELECT DISTINCT pt.post_id, ctm.canonical_id AS tag_id FROM post_tags pt JOIN ctm ON ctm.tag_id = pt.tag_id
       WHERE pt.post_id IN (SELECT id FROM posts)),
c AS (SELECT lk.tag_id, date_trunc('month', p.published_at)::DATE AS month, count(*) AS posts
      FROM lk JOIN posts p ON p.id = lk.post_id WHERE p.published_at IS NOT NULL GROUP BY 1, 2),
m AS (SELECT tag_id, month FROM c UNION SELECT tag_id, (month + INTERVAL 1 MONTH)::DATE FROM c
      WHERE month < (SELECT date_trunc('month', max(published_at)) FROM posts))
SELECT m.tag_id, ctm.name_key, strftime(m.month, '%Y-%m') AS month, coalesce(c.posts, 0) AS posts,
       coalesce(c.posts, 0) - coalesce(b.posts, 0) AS change
FROM m JOIN ctm USING (tag_id) LEFT JOIN c ON c.tag_id = m.tag_id AND c.month = m.month
LEFT JOIN c b ON b.tag_id = m.tag_id AND b.month = (m.month - INTERVAL 1 MONTH)::DATE
