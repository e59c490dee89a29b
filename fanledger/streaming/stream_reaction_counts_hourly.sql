SELECT post_id, date_trunc('hour', reacted_at) AS window_start, count(*) AS reactions, count(DISTINCT user_id) AS users
FROM (SELECT DISTINCT * FROM reactions) GROUP BY 1, 2
