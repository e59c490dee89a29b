WITH inv AS (SELECT DISTINCT id, subscription_id, transaction_code, issued_at, subtotal, tax, total FROM invoices),
b AS (SELECT t.creator_id, sum(i.total) AS billed FROM inv i JOIN subscriptions s ON s.id = i.subscription_id JOIN tiers t ON t.id = s.tier_id GROUP BY 1)
SELECT c.user_id AS creator_id, coalesce(b.billed, 0) AS billed,
       CASE WHEN coalesce(b.billed, 0) > 1000 THEN 'Diamante' WHEN coalesce(b.billed, 0) >= 500 THEN 'Oro' ELSE 'Plata' END AS band
FROM creators c LEFT JOIN b ON b.creator_id = c.user_id
