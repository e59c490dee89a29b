WITH inv AS (SELECT DISTINCT id, subscription_id, transaction_code, issued_at, subtotal, tax, total FROM invoices), b AS (SELECT subscription_id, count(*) AS n, sum(total) AS billed FROM inv GROUP BY 1)
SELECT s.id AS subscription_id, s.user_id, s.tier_id, t.creator_id, t.tier_rank, t.price AS tier_price, c.is_nsfw, c.category_id,
  CASE lower(trim(s.status)) WHEN 'activa' THEN 'Activa' WHEN 'cancelada' THEN 'Cancelada' WHEN 'vencida' THEN 'Vencida' END AS status,
  CAST(datediff('day', s.start_date, s.end_date) AS INTEGER) AS days, coalesce(b.n, 0) AS invoices, coalesce(b.billed, 0) AS billed
FROM subscriptions s LEFT JOIN tiers t ON t.id = s.tier_id LEFT JOIN creators c ON c.user_id = t.creator_id LEFT JOIN b ON b.subscription_id = s.id
