WITH s AS (SELECT s.id AS subscription_id, s.user_id, t.creator_id, s.start_date FROM subscriptions s JOIN tiers t ON t.id = s.tier_id),
x AS (SELECT a.user_id, p.creator_id, a.post_id, a.ts FROM (
    SELECT user_id, post_id, created_at AS ts FROM comments UNION ALL SELECT user_id, post_id, reacted_at FROM reactions) a
  JOIN posts p ON p.id = a.post_id),
j AS (SELECT s.subscription_id, x.post_id, x.ts FROM s JOIN x ON x.user_id = s.user_id AND x.creator_id = s.creator_id AND x.ts < s.start_date::TIMESTAMP),
n AS (SELECT subscription_id, count(DISTINCT post_id) AS n FROM j GROUP BY 1),
l AS (SELECT DISTINCT ON (subscription_id) subscription_id, post_id, ts FROM j ORDER BY subscription_id, ts DESC, post_id)
SELECT s.subscription_id, s.creator_id, l.post_id, l.ts AS touched_at, coalesce(n.n, 0) AS posts_touched
FROM s LEFT JOIN l USING (subscription_id) LEFT JOIN n USING (subscription_id)
