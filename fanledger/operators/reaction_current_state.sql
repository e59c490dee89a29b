WITH cur AS (SELECT user_id, post_id, arg_max(reaction_type_id, (reacted_at, reaction_type_id)) AS reaction_type_id, max(reacted_at) AS reacted_at, count(*) AS raw_rows FROM reactions GROUP BY 1, 2) SELECT user_id, post_id, reaction_type_id, reacted_at, raw_rows FROM cur
