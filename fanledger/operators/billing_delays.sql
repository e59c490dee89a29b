WITH inv AS (SELECT DISTINCT id, subscription_id, issued_at, transaction_code FROM invoices),
x AS (SELECT t.creator_id, i.id,
             datediff('day', coalesce(CAST(try_strptime(regexp_extract(transaction_code, '^(\d{8})-', 1), '%Y%m%d') AS DATE),
                        CAST(s.start_date + to_months(CAST(row_number() OVER (PARTITION BY i.subscription_id ORDER BY i.issued_at, i.id) - 1 AS INTEGER)) AS DATE)),
                      CAST(i.issued_at AS DATE)) AS delay
      FROM inv i JOIN subscriptions s ON s.id = i.subscription_id JOIN tiers t ON t.id = s.tier_id)
SELECT creator_id, count(*) AS invoices, count(*) FILTER (WHERE delay > 7) AS late_invoices,
       avg(delay) FILTER (WHERE delay > 7) AS mean_delay_days
FROM x GROUP BY 1
