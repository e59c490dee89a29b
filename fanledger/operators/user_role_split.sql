WITH u AS (SELECT DISTINCT id FROM users WHERE id IS NOT NULL)
SELECT 'creator' AS role, count(*) FILTER (WHERE id IN (SELECT user_id FROM creators)) AS users FROM u
UNION ALL SELECT 'fan', count(*) FILTER (WHERE id NOT IN (SELECT user_id FROM creators WHERE user_id IS NOT NULL)) FROM u
