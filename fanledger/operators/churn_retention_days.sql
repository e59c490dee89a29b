SELECT t.creator_id, u.nickname, t.name AS tier_name, t.tier_rank,
       CAST(trunc(sum(datediff('day', s.start_date, s.end_date)) / count(*)) AS INTEGER) AS avg_days
FROM subscriptions s JOIN tiers t ON t.id = s.tier_id JOIN creators c ON c.user_id = t.creator_id JOIN users u ON u.id = c.user_id
WHERE lower(rtrim(s.status)) = 'cancelada' GROUP BY 1, 2, 3, 4
