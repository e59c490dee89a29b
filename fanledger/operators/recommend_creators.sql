WITH a AS (SELECT DISTINCT t.creator_id, s.user_id FROM subscriptions s JOIN tiers t ON t.id = s.tier_id WHERE lower(rtrim(s.status)) = 'activa'),
n AS (SELECT creator_id, count(*) AS n FROM a GROUP BY 1),
p AS (SELECT x.creator_id, y.creator_id AS candidate, count(*) AS shared FROM a x JOIN a y ON x.user_id = y.user_id AND x.creator_id <> y.creator_id GROUP BY 1, 2),
j AS (SELECT p.creator_id, candidate, CAST((2000000 * shared + u.n + v.n - shared) // (2 * (u.n + v.n - shared)) AS DECIMAL(20, 0)) / 1000000 AS jaccard
  FROM p JOIN n u ON u.creator_id = p.creator_id JOIN n v ON v.creator_id = candidate),
k AS (SELECT * FROM j QUALIFY row_number() OVER (PARTITION BY creator_id ORDER BY jaccard DESC, candidate) <= 50),
s AS (SELECT a.user_id, k.candidate, round(sum(jaccard), 6) AS score FROM a JOIN users u ON u.id = a.user_id JOIN k USING (creator_id) JOIN creators c ON c.user_id = k.candidate
  WHERE k.candidate <> a.user_id AND NOT (c.is_nsfw AND u.birth_date > DATE '2008-07-15')
    AND NOT EXISTS (FROM a o WHERE o.user_id = a.user_id AND o.creator_id = k.candidate) GROUP BY 1, 2)
SELECT user_id, row_number() OVER w AS position, candidate AS creator_id, score FROM s
WINDOW w AS (PARTITION BY user_id ORDER BY score DESC, candidate) QUALIFY position <= 5
