SELECT s.id AS subscription_id, CASE WHEN ok THEN 'Activa' ELSE 'Vencida' END AS status,
  CASE WHEN ok THEN DATE '2026-08-15' ELSE renewal_date END AS renewal_date,
  CASE WHEN ok THEN DATE '2026-08-15' ELSE end_date END AS end_date,
  CASE WHEN ok THEN agreed_price + round(agreed_price * 0.16, 2) END AS invoice_total
FROM (SELECT *, EXISTS (FROM tiers t WHERE t.id = tier_id)
  AND EXISTS (FROM payment_methods p WHERE p.user_id = subscriptions.user_id AND expires_on >= DATE '2026-07-15') AS ok
  FROM subscriptions WHERE lower(rtrim(status)) = 'activa' AND end_date <= DATE '2026-07-15') s
