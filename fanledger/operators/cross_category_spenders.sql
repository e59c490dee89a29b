WITH inv AS (SELECT DISTINCT id, subscription_id, transaction_code, issued_at, subtotal, tax, total FROM invoices),
x AS (SELECT s.user_id, cat.name AS cat, i.total FROM inv i JOIN subscriptions s ON s.id = i.subscription_id
      JOIN tiers t ON t.id = s.tier_id JOIN creators c ON c.user_id = t.creator_id JOIN categories cat ON cat.id = c.category_id
      WHERE cat.name IN ('Tecnología', 'Fitness'))
SELECT x.user_id, u.nickname, sum(total) AS spend FROM x LEFT JOIN users u ON u.id = x.user_id GROUP BY 1, 2
HAVING count(*) FILTER (WHERE cat = 'Tecnología') > 0 AND count(*) FILTER (WHERE cat = 'Fitness') > 0 AND sum(total) > 140
