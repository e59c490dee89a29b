WITH inv AS (SELECT DISTINCT id, subscription_id, transaction_code, issued_at, subtotal, tax, total FROM invoices), ic AS (SELECT i.*, s.user_id, s.tier_id, t.creator_id FROM inv i JOIN subscriptions s ON s.id = i.subscription_id JOIN tiers t ON t.id = s.tier_id)
SELECT user_id, creator_id, sum(total) AS lifetime_billed, count(DISTINCT id) AS invoices, min(issued_at) AS first_invoice_at, max(issued_at) AS last_invoice_at FROM ic GROUP BY 1, 2
