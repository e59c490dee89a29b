SELECT s.id AS subscription_id,
  CASE WHEN t.id IS NULL OR c.user_id IS NULL OR u.id IS NULL THEN false
       WHEN c.is_nsfw AND (u.birth_date + INTERVAL 18 YEAR)::DATE > s.start_date THEN false ELSE true END AS accepted,
  CASE WHEN t.id IS NULL OR c.user_id IS NULL OR u.id IS NULL THEN 'unknown_reference'
       WHEN c.is_nsfw AND (u.birth_date + INTERVAL 18 YEAR)::DATE > s.start_date THEN 'underage' END AS reason
FROM subscriptions s LEFT JOIN tiers t ON t.id = s.tier_id LEFT JOIN creators c ON c.user_id = t.creator_id LEFT JOIN users u ON u.id = s.user_id
