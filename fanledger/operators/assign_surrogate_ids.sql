SELECT s.id AS subscription_id, (SELECT max(id) FROM invoices) + row_number() OVER (ORDER BY s.id) AS id FROM subscriptions s WHERE lower(rtrim(s.status)) = 'activa'
