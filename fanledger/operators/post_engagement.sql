WITH cur AS (SELECT user_id, post_id, arg_max(reaction_type_id, (reacted_at, reaction_type_id)) AS reaction_type_id, max(reacted_at) AS reacted_at, count(*) AS raw_rows FROM reactions GROUP BY 1, 2),
c AS (SELECT post_id, count(DISTINCT id) AS comments, count(DISTINCT id) FILTER (WHERE parent_id IS NOT NULL) AS replies,
      count(DISTINCT user_id) AS commenters, max(created_at) AS lc FROM comments GROUP BY 1),
r AS (SELECT post_id, count(*) AS reactions, max(reacted_at) AS lr FROM cur GROUP BY 1)
SELECT p.id AS post_id, p.creator_id, coalesce(c.comments, 0) AS comments, coalesce(c.replies, 0) AS replies, coalesce(c.commenters, 0) AS commenters,
  coalesce(r.reactions, 0) AS reactions, greatest(c.lc, r.lr) AS last_activity_at FROM posts p LEFT JOIN c ON c.post_id = p.id LEFT JOIN r ON r.post_id = p.id
