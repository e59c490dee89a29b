WITH RECURSIVE c AS (SELECT DISTINCT id, post_id, parent_id, user_id, created_at FROM comments),
walk AS (SELECT id AS comment_id, id AS cur, parent_id AS nxt, 0 AS steps FROM c
         UNION ALL SELECT w.comment_id, p.id, p.parent_id, w.steps + 1 FROM walk w JOIN c p ON p.id = w.nxt
         WHERE w.steps < (SELECT count(*) FROM c)),
last AS (SELECT comment_id, arg_max_null(nxt, steps) AS nxt, max(steps) AS steps, arg_max(cur, steps) AS cur FROM walk GROUP BY 1),
d AS (SELECT c.*, l.cur AS root_id, l.steps AS depth FROM c JOIN last l ON l.comment_id = c.id WHERE l.nxt IS NULL)
SELECT root_id, max(CASE WHEN id = root_id THEN post_id END) AS post_id, count(*) AS comments, CAST(max(depth) AS INTEGER) AS max_depth,
  count(DISTINCT user_id) AS participants, max(created_at) AS last_reply_at FROM d GROUP BY 1
