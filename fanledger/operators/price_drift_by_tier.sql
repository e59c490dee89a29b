SELECT t.id AS tier_id, t.price, count(*) AS active_subs, count(*) FILTER (WHERE s.agreed_price <> t.price) AS drifted,
  coalesce(sum(t.price - s.agreed_price) FILTER (WHERE s.agreed_price <> t.price), 0) AS monthly_gap
FROM subscriptions s JOIN tiers t ON t.id = s.tier_id WHERE lower(rtrim(s.status)) = 'activa' GROUP BY 1, 2
