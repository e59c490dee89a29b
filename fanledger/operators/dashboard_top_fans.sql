WITH cand AS (SELECT DISTINCT t.creator_id, s.user_id FROM subscriptions s JOIN tiers t ON t.id = s.tier_id
      JOIN users u ON u.id = s.user_id WHERE lower(rtrim(s.status)) = 'activa'),
cc AS (SELECT user_id, count(DISTINCT id) AS n FROM comments GROUP BY 1),
rr AS (SELECT user_id, count(DISTINCT post_id) AS n FROM reactions GROUP BY 1),
x AS (SELECT cand.creator_id, cand.user_id, u.nickname, coalesce(cc.n, 0) AS comments, coalesce(rr.n, 0) AS reactions,
             coalesce(cc.n, 0) + coalesce(rr.n, 0) AS interactions
      FROM cand JOIN users u ON u.id = cand.user_id LEFT JOIN cc ON cc.user_id = cand.user_id LEFT JOIN rr ON rr.user_id = cand.user_id),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY creator_id ORDER BY interactions DESC, user_id) AS INTEGER) AS fan_rank FROM x)
SELECT creator_id, fan_rank, user_id, nickname, comments, reactions, interactions FROM k WHERE fan_rank <= 5
