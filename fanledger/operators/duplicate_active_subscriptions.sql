SELECT s.user_id, t.creator_id, count(*) AS active_subscriptions, list_sort(list(s.id)) AS subscription_ids
FROM subscriptions s JOIN tiers t ON t.id = s.tier_id WHERE lower(rtrim(s.status)) = 'activa' GROUP BY 1, 2 HAVING count(*) >= 2
