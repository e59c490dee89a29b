WITH d AS (SELECT CAST(range AS DATE) AS day FROM range(DATE '2026-01-01', DATE '2026-07-01', INTERVAL 1 DAY))
SELECT t.creator_id, d.day, count(*) AS running, count(DISTINCT s.user_id) AS running_users
FROM subscriptions s JOIN tiers t ON t.id = s.tier_id JOIN d ON s.start_date <= d.day AND d.day < s.end_date GROUP BY 1, 2
