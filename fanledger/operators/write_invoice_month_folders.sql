WITH inv AS (SELECT DISTINCT id, subscription_id, transaction_code, issued_at, subtotal, tax, total FROM invoices) SELECT strftime(issued_at, '%Y-%m') AS month, count(*) AS invoices, sum(total) AS billed FROM inv GROUP BY 1
