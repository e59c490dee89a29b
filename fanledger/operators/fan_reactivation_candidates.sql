WITH l AS (SELECT user_id, max(end_date) AS last_end FROM subscriptions GROUP BY 1
           HAVING count(*) FILTER (WHERE lower(rtrim(status)) = 'activa') = 0
              AND max(end_date) <= DATE '2026-07-15' AND max(end_date) >= DATE '2026-07-15' - INTERVAL 90 DAY),
c AS (SELECT l.user_id, count(*) AS n FROM (SELECT DISTINCT id, user_id, created_at FROM comments) x JOIN l ON l.user_id = x.user_id
      WHERE CAST(x.created_at AS DATE) > l.last_end GROUP BY 1),
r AS (SELECT l.user_id, count(*) AS n FROM (SELECT DISTINCT * FROM reactions) x JOIN l ON l.user_id = x.user_id
      WHERE CAST(x.reacted_at AS DATE) > l.last_end GROUP BY 1),
inv AS (SELECT DISTINCT id, subscription_id, total FROM invoices),
sp AS (SELECT s.user_id, sum(i.total) AS spent FROM inv i JOIN subscriptions s ON s.id = i.subscription_id GROUP BY 1)
SELECT l.user_id, u.nickname, l.last_end, coalesce(c.n, 0) AS comments_since, coalesce(r.n, 0) AS reactions_since,
       coalesce(sp.spent, 0) AS spent
FROM l LEFT JOIN c ON c.user_id = l.user_id LEFT JOIN r ON r.user_id = l.user_id LEFT JOIN sp ON sp.user_id = l.user_id
LEFT JOIN users u ON u.id = l.user_id
WHERE coalesce(c.n, 0) + coalesce(r.n, 0) > 0
