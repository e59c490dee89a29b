WITH c AS (SELECT DISTINCT id, post_id, user_id, parent_id FROM comments)
SELECT p.creator_id, count(*) AS comments, count(*) FILTER (WHERE parent_id IS NOT NULL) AS replies,
  count(*) FILTER (WHERE parent_id IS NOT NULL) / count(*) AS reply_rate, count(DISTINCT c.user_id) AS commenters
FROM c JOIN posts p ON p.id = c.post_id GROUP BY 1
