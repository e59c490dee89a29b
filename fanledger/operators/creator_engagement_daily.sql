WITH cur AS (SELECT user_id, post_id, arg_max(reaction_type_id, (reacted_at, reaction_type_id)) AS reaction_type_id, max(reacted_at) AS reacted_at, count(*) AS raw_rows FROM reactions GROUP BY 1, 2),
e AS (SELECT post_id, CAST(created_at AS DATE) AS day, 1 AS c, 0 AS r FROM (SELECT DISTINCT id, post_id, created_at FROM comments)
      UNION ALL SELECT post_id, CAST(reacted_at AS DATE), 0, 1 FROM cur)
SELECT p.creator_id, e.day, sum(c) AS comments, sum(r) AS reactions FROM e JOIN posts p ON p.id = e.post_id GROUP BY 1, 2
