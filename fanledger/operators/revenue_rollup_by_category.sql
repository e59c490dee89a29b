WITH inv AS (SELECT DISTINCT id, subscription_id, transaction_code, issued_at, subtotal, tax, total FROM invoices), ic AS (SELECT i.*, s.user_id, s.tier_id, t.creator_id FROM inv i JOIN subscriptions s ON s.id = i.subscription_id JOIN tiers t ON t.id = s.tier_id), x AS (SELECT cat.id AS category_id, strftime(ic.issued_at, '%Y-%m') AS month, ic.id, ic.total FROM ic
  JOIN creators c ON c.user_id = ic.creator_id JOIN categories cat ON cat.id = c.category_id),
r AS (SELECT category_id, month, sum(total) AS billed, count(DISTINCT id) AS invoices FROM x GROUP BY ROLLUP (category_id, month))
SELECT r.category_id, cat.name AS category, r.month, r.billed, r.invoices FROM r LEFT JOIN categories cat ON cat.id = r.category_id
