SELECT t.creator_id, count(*) AS due_subscriptions, sum(s.agreed_price + round(s.agreed_price * 0.16, 2)) AS due_amount
FROM subscriptions s JOIN tiers t ON t.id = s.tier_id
WHERE lower(rtrim(s.status)) = 'activa' AND s.renewal_date >= DATE '2026-07-15' AND s.renewal_date < DATE '2026-08-14'
GROUP BY 1
