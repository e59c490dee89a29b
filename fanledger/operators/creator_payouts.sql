WITH inv AS (SELECT DISTINCT id, subscription_id, transaction_code, issued_at, subtotal, tax, total FROM invoices),
b AS (SELECT t.creator_id, sum(i.total) AS billed FROM inv i JOIN subscriptions s ON s.id = i.subscription_id JOIN tiers t ON t.id = s.tier_id
      WHERE lower(rtrim(s.status)) = 'activa' AND i.issued_at >= TIMESTAMP '2026-07-01' AND i.issued_at < TIMESTAMP '2026-08-01' GROUP BY 1)
SELECT b.creator_id, c.bank_name, c.bank_account, u.nickname AS payee, billed,
       CAST(billed * 0.20 AS DECIMAL(23,4)) AS fee, CAST(billed * 0.80 AS DECIMAL(23,4)) AS net
FROM b JOIN creators c ON c.user_id = b.creator_id JOIN users u ON u.id = c.user_id
