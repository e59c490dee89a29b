WITH inv AS (SELECT DISTINCT id, subscription_id, issued_at, total FROM invoices)
SELECT t.creator_id, count(*) AS invoices, sum(i.total) AS exposure
FROM inv i JOIN subscriptions s ON s.id = i.subscription_id JOIN tiers t ON t.id = s.tier_id
WHERE CAST(i.issued_at AS DATE) > s.end_date
GROUP BY 1
