WITH inv AS (SELECT DISTINCT id, subscription_id, total FROM invoices),
x AS (SELECT t.creator_id, t.tier_rank, sum(i.total) AS billed, count(*) AS invoices
      FROM inv i JOIN subscriptions s ON s.id = i.subscription_id JOIN tiers t ON t.id = s.tier_id GROUP BY 1, 2)
SELECT creator_id, tier_rank, billed, invoices,
       CASE WHEN sum(billed) OVER (PARTITION BY creator_id) <> 0 THEN billed / sum(billed) OVER (PARTITION BY creator_id) END AS share
FROM x
