WITH cur AS (SELECT user_id, post_id, arg_max(reaction_type_id, (reacted_at, reaction_type_id)) AS reaction_type_id, max(reacted_at) AS reacted_at, count(*) AS raw_rows FROM reactions GROUP BY 1, 2)
SELECT cur.user_id, u.nickname, count(*) AS reactions FROM cur JOIN users u ON u.id = cur.user_id GROUP BY 1, 2
HAVING count(DISTINCT CASE WHEN reaction_type_id BETWEEN 1 AND 7 THEN reaction_type_id END) = 7
