WITH inv AS (SELECT DISTINCT id, subscription_id, transaction_code, issued_at, subtotal, tax, total FROM invoices),
act AS (SELECT t.creator_id, count(*) AS n FROM subscriptions s JOIN tiers t ON s.tier_id = t.id WHERE lower(rtrim(s.status)) = 'activa' GROUP BY 1),
bil AS (SELECT t.creator_id, sum(i.total) AS billed FROM inv i JOIN subscriptions s ON i.subscription_id = s.id
        JOIN tiers t ON s.tier_id = t.id WHERE i.issued_at >= TIMESTAMP '2026-06-15 00:00:00' GROUP BY 1)
SELECT c.user_id AS creator_id, u.nickname, cat.name AS category, coalesce(a.n, 0) AS active_subs,
       coalesce(b.billed, 0) AS billed,
       CASE WHEN coalesce(b.billed, 0) > 1000 THEN 'Diamante' WHEN coalesce(b.billed, 0) >= 500 THEN 'Oro' ELSE 'Plata' END AS band
FROM creators c JOIN users u ON u.id = c.user_id JOIN categories cat ON cat.id = c.category_id
LEFT JOIN act a ON a.creator_id = c.user_id LEFT JOIN bil b ON b.creator_id = c.user_id
