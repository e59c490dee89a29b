WITH s AS (SELECT s.user_id, t.creator_id, min(s.start_date) AS first_start
           FROM subscriptions s JOIN tiers t ON t.id = s.tier_id GROUP BY 1, 2),
inv AS (SELECT DISTINCT id, subscription_id, total FROM invoices),
p AS (SELECT s.user_id, t.creator_id, sum(i.total) AS billed, count(*) AS invoices
      FROM inv i JOIN subscriptions s ON s.id = i.subscription_id JOIN tiers t ON t.id = s.tier_id GROUP BY 1, 2)
SELECT s.creator_id, strftime(s.first_start, '%Y-%m') AS cohort, count(*) AS subscribers,
       count(p.billed) AS paying_subscribers, coalesce(sum(p.billed), 0) AS billed, coalesce(sum(p.invoices), 0) AS invoices
FROM s LEFT JOIN p ON p.user_id = s.user_id AND p.creator_id = s.creator_id GROUP BY 1, 2
