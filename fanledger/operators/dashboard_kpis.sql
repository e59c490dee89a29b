WITH inv AS (SELECT DISTINCT id, subscription_id, transaction_code, issued_at, subtotal, tax, total FROM invoices),
e AS (SELECT t.creator_id, sum(i.total) AS earned FROM inv i JOIN subscriptions s ON s.id = i.subscription_id JOIN tiers t ON t.id = s.tier_id
      WHERE i.issued_at >= TIMESTAMP '2026-01-01' AND i.issued_at <= TIMESTAMP '2026-06-30' GROUP BY 1),
n AS (SELECT t.creator_id, count(DISTINCT s.user_id) AS n FROM subscriptions s JOIN tiers t ON t.id = s.tier_id
      WHERE s.start_date BETWEEN DATE '2026-01-01' AND DATE '2026-06-30' GROUP BY 1)
SELECT c.user_id AS creator_id, coalesce(e.earned, 0) AS earned, coalesce(n.n, 0) AS new_subscribers
FROM creators c LEFT JOIN e ON e.creator_id = c.user_id LEFT JOIN n ON n.creator_id = c.user_id
