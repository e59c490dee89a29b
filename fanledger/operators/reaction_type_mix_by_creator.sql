WITH cur AS (SELECT user_id, post_id, arg_max(reaction_type_id, (reacted_at, reaction_type_id)) AS reaction_type_id, max(reacted_at) AS reacted_at, count(*) AS raw_rows FROM reactions GROUP BY 1, 2), x AS (SELECT p.creator_id, cur.reaction_type_id, count(*) AS reactions FROM cur JOIN posts p ON p.id = cur.post_id GROUP BY 1, 2)
SELECT creator_id, reaction_type_id, reactions, reactions / sum(reactions) OVER (PARTITION BY creator_id) AS share FROM x
