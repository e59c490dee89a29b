WITH s AS (SELECT t.creator_id, s.* FROM subscriptions s JOIN tiers t ON t.id = s.tier_id),
e AS (SELECT creator_id, strftime(start_date, '%Y-%m') AS month, 1 AS st, 0 AS ca, 0 AS ex FROM s
      UNION ALL SELECT creator_id, strftime(end_date, '%Y-%m'), 0, CASE WHEN lower(rtrim(status)) = 'cancelada' THEN 1 ELSE 0 END,
      CASE WHEN lower(rtrim(status)) = 'vencida' THEN 1 ELSE 0 END FROM s)
SELECT creator_id, month, sum(st) AS started, sum(ca) AS cancelled, sum(ex) AS expired, sum(st) - sum(ca) - sum(ex) AS net_change FROM e GROUP BY 1, 2
