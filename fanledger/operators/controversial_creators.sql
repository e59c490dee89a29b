WITH r AS (SELECT post_id, count(DISTINCT user_id) AS n FROM reactions GROUP BY 1),
cm AS (SELECT post_id, count(DISTINCT id) AS n FROM comments GROUP BY 1),
pp AS (SELECT p.creator_id, CASE WHEN r.n > 0 THEN coalesce(cm.n, 0)::DOUBLE / r.n END AS ratio
       FROM posts p LEFT JOIN r ON r.post_id = p.id LEFT JOIN cm ON cm.post_id = p.id)
SELECT pp.creator_id, u.nickname, count(*) AS posts, avg(ratio) AS avg_ratio
FROM pp JOIN creators c ON c.user_id = pp.creator_id JOIN users u ON u.id = c.user_id
GROUP BY 1, 2 HAVING avg(ratio) > 2.0
