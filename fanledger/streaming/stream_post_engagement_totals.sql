WITH c AS (SELECT post_id, count(DISTINCT id) AS n FROM comments GROUP BY 1),
r AS (SELECT post_id, count(DISTINCT user_id) AS n FROM reactions GROUP BY 1)
SELECT coalesce(c.post_id, r.post_id) AS post_id, coalesce(c.n, 0) AS comments, coalesce(r.n, 0) AS reactions FROM c FULL JOIN r ON r.post_id = c.post_id
