WITH cm AS (SELECT post_id, count(DISTINCT id) AS n FROM comments GROUP BY 1),
r AS (SELECT post_id, count(DISTINCT user_id) AS n FROM reactions GROUP BY 1),
x AS (SELECT p.creator_id, p.id AS post_id, p.title, p.published_at, p.content_type, coalesce(cm.n, 0) AS comments,
             coalesce(r.n, 0) AS reactions, coalesce(cm.n, 0) + coalesce(r.n, 0) AS interactions
      FROM posts p LEFT JOIN cm ON cm.post_id = p.id LEFT JOIN r ON r.post_id = p.id
      WHERE p.published_at >= TIMESTAMP '2026-01-01' AND p.published_at <= TIMESTAMP '2026-06-30'),
k AS (SELECT *, row_number() OVER (PARTITION BY creator_id ORDER BY interactions DESC, post_id) AS rk FROM x)
SELECT creator_id, post_id, title, published_at, content_type, comments, reactions, interactions FROM k WHERE rk = 1
