WITH s AS (SELECT t.creator_id, s.start_date, s.end_date FROM subscriptions s JOIN tiers t ON t.id = s.tier_id),
k AS (SELECT s.creator_id, s.start_date, g.k FROM s, generate_series(0, 600) g(k)
      WHERE CAST(s.start_date + to_months(CAST(g.k AS INTEGER)) AS DATE) < s.end_date
        AND CAST(s.start_date + to_months(CAST(g.k AS INTEGER)) AS DATE) <= DATE '2026-07-15'),
e AS (SELECT creator_id, strftime(CAST(start_date + to_months(CAST(k AS INTEGER)) AS DATE), '%Y-%m') AS month, count(*) AS expected FROM k GROUP BY 1, 2),
inv AS (SELECT DISTINCT id, subscription_id, issued_at FROM invoices),
i AS (SELECT t.creator_id, strftime(i.issued_at, '%Y-%m') AS month, count(*) AS issued
      FROM inv i JOIN subscriptions s ON s.id = i.subscription_id JOIN tiers t ON t.id = s.tier_id GROUP BY 1, 2)
SELECT coalesce(e.creator_id, i.creator_id) AS creator_id, coalesce(e.month, i.month) AS month,
       coalesce(e.expected, 0) AS expected, coalesce(i.issued, 0) AS issued, coalesce(i.issued, 0) - coalesce(e.expected, 0) AS gap
FROM e FULL JOIN i ON e.creator_id = i.creator_id AND e.month = i.month
