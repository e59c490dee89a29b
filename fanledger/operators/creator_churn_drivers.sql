SELECT t.creator_id, strftime(s.end_date, '%Y-%m') AS month, t.tier_rank,
       CASE WHEN datediff('day', s.start_date, s.end_date) <= 30 THEN 'under 1 month'
            WHEN datediff('day', s.start_date, s.end_date) <= 90 THEN '1-3 months'
            WHEN datediff('day', s.start_date, s.end_date) <= 180 THEN '3-6 months'
            ELSE 'over 6 months' END AS tenure_band,
       count(*) AS cancelled
FROM subscriptions s JOIN tiers t ON t.id = s.tier_id
WHERE lower(rtrim(s.status)) = 'cancelada'
GROUP BY 1, 2, 3, 4
