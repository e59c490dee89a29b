WITH subs AS (SELECT t.creator_id, count(DISTINCT s.user_id) AS n FROM subscriptions s JOIN tiers t ON t.id = s.tier_id WHERE lower(rtrim(s.status)) = 'activa' GROUP BY 1),
cur AS (SELECT user_id, post_id, arg_max(reaction_type_id, (reacted_at, reaction_type_id)) AS reaction_type_id, max(reacted_at) AS reacted_at, count(*) AS raw_rows FROM reactions GROUP BY 1, 2),
rec AS (SELECT p.creator_id, count(*) AS n FROM cur JOIN posts p ON p.id = cur.post_id
        WHERE cur.reacted_at >= TIMESTAMP '2026-06-15 00:00:00' GROUP BY 1),
fp AS (SELECT creator_id, min(published_at) AS f FROM posts GROUP BY 1),
rep AS (SELECT c.user_id AS creator_id, coalesce(subs.n, 0) AS subscribers, coalesce(rec.n, 0) AS recent_reactions,
               CAST(greatest(coalesce(12 * (2026 - year(fp.f)) + 7 - month(fp.f), 0), 0) AS INTEGER) AS tenure_months
        FROM creators c LEFT JOIN subs ON subs.creator_id = c.user_id LEFT JOIN rec ON rec.creator_id = c.user_id
        LEFT JOIN fp ON fp.creator_id = c.user_id)
SELECT creator_id, subscribers, recent_reactions, tenure_months, CAST(least(100, 0.5 * subscribers + 0.1 * recent_reactions + 2 * tenure_months) AS DECIMAL(5,2)) AS reputation FROM rep
