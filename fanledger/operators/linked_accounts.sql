WITH RECURSIVE d AS (
  SELECT id AS user_id, lower(trim(email)) AS detail FROM users WHERE trim(email) LIKE '%_@__%.__%'
  UNION
  SELECT user_id, last4 || chr(10) || lower(trim(brand)) || chr(10) || lower(trim(holder)) || chr(10) || expires_on
  FROM payment_methods WHERE user_id IN (SELECT id FROM users)),
g AS (SELECT * FROM d WHERE detail IN (SELECT detail FROM d GROUP BY 1 HAVING count(DISTINCT user_id) > 1)),
r AS (SELECT DISTINCT user_id, user_id AS reached FROM g
  UNION SELECT r.user_id, y.user_id FROM r JOIN g x ON x.user_id = r.reached JOIN g y ON y.detail = x.detail),
c AS (SELECT user_id, min(reached) AS group_id FROM r GROUP BY 1)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS accounts FROM c
