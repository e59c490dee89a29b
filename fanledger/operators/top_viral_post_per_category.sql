WITH r AS (SELECT post_id, count(DISTINCT user_id) AS n FROM reactions GROUP BY 1),
cm AS (SELECT post_id, count(DISTINCT id) AS n FROM comments GROUP BY 1),
s AS (SELECT cat.name AS category, cat.id AS category_id, p.id AS post_id, p.title, p.creator_id, u.nickname AS creator,
             CAST(1.5 * coalesce(r.n, 0) + 3 * coalesce(cm.n, 0) AS DECIMAL(22,1)) AS score
      FROM posts p JOIN creators c ON c.user_id = p.creator_id JOIN users u ON u.id = c.user_id
      JOIN categories cat ON cat.id = c.category_id LEFT JOIN r ON r.post_id = p.id LEFT JOIN cm ON cm.post_id = p.id)
SELECT category, post_id, title, creator_id, creator, score FROM s
WHERE score = (SELECT max(score) FROM s s2 WHERE s2.category_id = s.category_id)
