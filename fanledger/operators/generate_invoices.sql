WITH a AS (SELECT s.*, t.creator_id FROM subscriptions s JOIN tiers t ON t.id = s.tier_id WHERE lower(rtrim(s.status)) = 'activa')
SELECT (SELECT max(id) FROM invoices) + row_number() OVER (ORDER BY a.id) AS id, a.id AS subscription_id,
  '20260715-' || a.user_id || '-' || a.id || '-' || a.tier_id || '-' || a.creator_id AS transaction_code,
  TIMESTAMP '2026-07-15 00:00:00' AS issued_at, a.agreed_price AS subtotal, CAST(round(a.agreed_price * 0.16, 2) AS DECIMAL(10,2)) AS tax,
  CAST(a.agreed_price + round(a.agreed_price * 0.16, 2) AS DECIMAL(10,2)) AS total FROM a
