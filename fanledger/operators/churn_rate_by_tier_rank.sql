SELECT t.tier_rank, count(*) AS subscriptions, count(*) FILTER (WHERE lower(rtrim(s.status)) = 'activa') AS active,
  count(*) FILTER (WHERE lower(rtrim(s.status)) = 'cancelada') AS cancelled, count(*) FILTER (WHERE lower(rtrim(s.status)) = 'vencida') AS expired,
  count(*) FILTER (WHERE lower(rtrim(s.status)) = 'cancelada') / count(*) AS churn_rate
FROM subscriptions s JOIN tiers t ON t.id = s.tier_id GROUP BY 1
