WITH RECURSIVE c AS (SELECT DISTINCT id, post_id, parent_id FROM comments),
walk AS (SELECT id AS comment_id, id AS cur, parent_id AS nxt, 0 AS steps FROM c
         UNION ALL SELECT w.comment_id, p.id, p.parent_id, w.steps + 1 FROM walk w JOIN c p ON p.id = w.nxt
         WHERE w.steps < (SELECT count(*) FROM c)),
last AS (SELECT comment_id, arg_max_null(nxt, steps) AS nxt, max(steps) AS steps, arg_max(cur, steps) AS cur FROM walk GROUP BY 1)
SELECT c.id AS comment_id, c.post_id,
  CASE WHEN l.nxt IS NULL THEN l.cur END AS root_id,
  CASE WHEN l.steps >= (SELECT count(*) FROM c) THEN NULL ELSE CAST(l.steps AS INTEGER) END AS depth,
  l.nxt IS NOT NULL AS broken
FROM c JOIN last l ON l.comment_id = c.id
