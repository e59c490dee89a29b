SELECT a.user_id, row_number() OVER w AS position, p.id AS post_id, p.creator_id, p.published_at
FROM (SELECT DISTINCT s.user_id, t.creator_id FROM subscriptions s JOIN tiers t ON t.id = s.tier_id WHERE lower(rtrim(s.status)) = 'activa') a
JOIN posts p ON p.creator_id = a.creator_id AND p.published_at <= TIMESTAMP '2026-07-15'
WINDOW w AS (PARTITION BY a.user_id ORDER BY p.published_at DESC, p.id DESC) QUALIFY position <= 20
