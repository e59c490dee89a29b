WITH b AS (SELECT t.creator_id, count(*) AS subscriptions,
             sum(agreed_price + CAST(round(agreed_price * 0.16, 2) AS DECIMAL(10,2))) AS billed
      FROM subscriptions s JOIN tiers t ON t.id = s.tier_id
      WHERE lower(rtrim(s.status)) = 'activa' AND s.start_date < DATE '2026-09-01' GROUP BY 1)
SELECT creator_id, '2026-08' AS month, subscriptions, billed,
       CAST(billed * 0.20 AS DECIMAL(23,4)) AS fee, CAST(billed * 0.80 AS DECIMAL(23,4)) AS net FROM b
