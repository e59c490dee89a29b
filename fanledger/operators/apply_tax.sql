WITH inv AS (SELECT DISTINCT id, subscription_id, transaction_code, issued_at, subtotal, tax, total FROM invoices)
SELECT id, subtotal, CAST(round(subtotal * 0.16, 2) AS DECIMAL(10,2)) AS tax,
       CAST(subtotal + round(subtotal * 0.16, 2) AS DECIMAL(10,2)) AS total,
       coalesce(tax = CAST(round(subtotal * 0.16, 2) AS DECIMAL(10,2)) AND total = CAST(subtotal + round(subtotal * 0.16, 2) AS DECIMAL(10,2)), false) AS matches
FROM inv
