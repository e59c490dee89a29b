WITH cur AS (SELECT user_id, post_id, arg_max(reaction_type_id, (reacted_at, reaction_type_id)) AS reaction_type_id, max(reacted_at) AS reacted_at, count(*) AS raw_rows FROM reactions GROUP BY 1, 2),
c AS (SELECT user_id, count(DISTINCT id) AS comments, count(DISTINCT post_id) AS pc FROM comments GROUP BY 1),
r AS (SELECT user_id, count(*) AS reactions, count(DISTINCT reaction_type_id) AS rt FROM cur GROUP BY 1)
SELECT u.id AS user_id, coalesce(c.comments, 0) AS comments, coalesce(c.pc, 0) AS posts_commented, coalesce(r.reactions, 0) AS reactions, coalesce(r.rt, 0) AS reaction_types
FROM users u LEFT JOIN c ON c.user_id = u.id LEFT JOIN r ON r.user_id = u.id
