WITH s AS (SELECT s.user_id, t.creator_id, s.id AS subscription_id, s.tier_id, t.tier_rank, s.start_date
           FROM subscriptions s JOIN tiers t ON t.id = s.tier_id),
l AS (SELECT *, lag(tier_id) OVER w AS from_tier_id, lag(tier_rank) OVER w AS from_rank, lag(start_date) OVER w AS from_start
      FROM s WINDOW w AS (PARTITION BY user_id, creator_id ORDER BY start_date, subscription_id))
SELECT user_id, creator_id, from_tier_id, tier_id AS to_tier_id, from_rank, tier_rank AS to_rank,
       CAST((year(start_date) - year(from_start)) * 12 + month(start_date) - month(from_start) AS INTEGER) AS months_between
FROM l WHERE tier_rank > from_rank
