WITH inv AS (SELECT DISTINCT id, subscription_id, transaction_code, issued_at, subtotal, tax, total FROM invoices), ic AS (SELECT i.*, s.user_id, s.tier_id, t.creator_id FROM inv i JOIN subscriptions s ON s.id = i.subscription_id JOIN tiers t ON t.id = s.tier_id)
SELECT creator_id, strftime(issued_at, '%Y-%m') AS month, sum(total) AS billed, count(DISTINCT id) AS invoices, count(DISTINCT user_id) AS paying_users FROM ic GROUP BY 1, 2
