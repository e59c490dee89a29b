SELECT c.user_id AS creator_id, count(t.id) AS tiers, count(t.id) BETWEEN 1 AND 3 AS ok
FROM creators c LEFT JOIN tiers t ON t.creator_id = c.user_id GROUP BY 1
