WITH inv AS (SELECT DISTINCT id, subscription_id, transaction_code, issued_at, subtotal, tax, total FROM invoices), g AS (SELECT sum(total) AS gt FROM inv),
b AS (SELECT lower(rtrim(u.country)) AS country_key, sum(i.total) AS billed FROM inv i
      JOIN subscriptions s ON s.id = i.subscription_id JOIN users u ON u.id = s.user_id GROUP BY 1)
SELECT country_key, billed, CAST(round(billed * 100 / gt, 1) AS DECIMAL(5,1)) AS share_pct,
       CAST(CAST(round(billed * 100 / gt, 1) AS DECIMAL(5,1)) AS VARCHAR) || '%' AS share_label FROM b, g
