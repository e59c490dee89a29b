SELECT DISTINCT id, subscription_id, transaction_code, issued_at, subtotal, tax, total FROM invoices
