WITH inv AS (SELECT DISTINCT id, subscription_id, transaction_code, issued_at, subtotal, tax, total FROM invoices),
a AS (SELECT s.* FROM subscriptions s WHERE lower(rtrim(s.status)) = 'activa'
      AND s.user_id NOT IN (SELECT user_id FROM comments) AND s.user_id NOT IN (SELECT user_id FROM reactions)),
d AS (SELECT user_id, coalesce(max(renewal_date), max(start_date)) AS last_subscription FROM a GROUP BY 1),
sp AS (SELECT a.user_id, sum(i.total) AS spent FROM a JOIN inv i ON i.subscription_id = a.id GROUP BY 1)
SELECT d.user_id, u.nickname, d.last_subscription, coalesce(sp.spent, 0) AS spent
FROM d JOIN users u ON u.id = d.user_id LEFT JOIN sp ON sp.user_id = d.user_id
