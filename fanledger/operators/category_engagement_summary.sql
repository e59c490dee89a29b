WITH cur AS (SELECT user_id, post_id, arg_max(reaction_type_id, (reacted_at, reaction_type_id)) AS reaction_type_id, max(reacted_at) AS reacted_at, count(*) AS raw_rows FROM reactions GROUP BY 1, 2),
cr AS (SELECT c.user_id, c.category_id FROM creators c),
ps AS (SELECT p.id, p.creator_id FROM posts p),
cc AS (SELECT cr.category_id, count(DISTINCT cm.id) AS n FROM comments cm JOIN ps ON ps.id = cm.post_id JOIN cr ON cr.user_id = ps.creator_id GROUP BY 1),
rr AS (SELECT cr.category_id, count(*) AS n FROM cur JOIN ps ON ps.id = cur.post_id JOIN cr ON cr.user_id = ps.creator_id GROUP BY 1),
pc AS (SELECT cr.category_id, count(*) AS n FROM ps JOIN cr ON cr.user_id = ps.creator_id GROUP BY 1),
sc AS (SELECT cr.category_id, count(*) AS n FROM subscriptions s JOIN tiers t ON t.id = s.tier_id JOIN cr ON cr.user_id = t.creator_id WHERE lower(rtrim(s.status)) = 'activa' GROUP BY 1),
nc AS (SELECT category_id, count(*) AS n FROM cr GROUP BY 1)
SELECT cat.id AS category_id, cat.name AS category, coalesce(nc.n, 0) AS creators, coalesce(pc.n, 0) AS posts, coalesce(cc.n, 0) AS comments,
  coalesce(rr.n, 0) AS reactions, coalesce(sc.n, 0) AS active_subscriptions
FROM categories cat LEFT JOIN nc ON nc.category_id = cat.id LEFT JOIN pc ON pc.category_id = cat.id LEFT JOIN cc ON cc.category_id = cat.id
LEFT JOIN rr ON rr.category_id = cat.id LEFT JOIN sc ON sc.category_id = cat.id
