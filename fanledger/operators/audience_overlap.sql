WITH a AS (SELECT DISTINCT t.creator_id, s.user_id FROM subscriptions s JOIN tiers t ON t.id = s.tier_id WHERE lower(rtrim(s.status)) = 'activa'),
n AS (SELECT creator_id, count(*) AS n FROM a GROUP BY 1),
p AS (SELECT x.creator_id AS creator_a, y.creator_id AS creator_b, count(*) AS shared FROM a x JOIN a y ON x.user_id = y.user_id AND x.creator_id < y.creator_id GROUP BY 1, 2)
SELECT creator_a, creator_b, shared, shared / (na.n + nb.n - shared) AS jaccard FROM p JOIN n na ON na.creator_id = creator_a JOIN n nb ON nb.creator_id = creator_b
