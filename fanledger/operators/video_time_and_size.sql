SELECT c.user_id AS creator_id, u.nickname,
       CAST(sum(v.duration_s) // 3600 AS VARCHAR) || 'h ' || CAST((sum(v.duration_s) % 3600) // 60 AS VARCHAR) || 'm' AS duration,
       CAST(CAST((sum(v.duration_s * CASE WHEN lower(rtrim(v.resolution)) = '4k' THEN 50 WHEN lower(rtrim(v.resolution)) = '1080p' THEN 10 ELSE 5 END) + 30) // 60 AS DECIMAL(20,0)) * 0.01 AS DECIMAL(20,2)) AS est_gb
FROM videos v JOIN posts p ON p.id = v.post_id JOIN creators c ON c.user_id = p.creator_id JOIN users u ON u.id = c.user_id
JOIN categories cat ON cat.id = c.category_id WHERE cat.name = 'Gaming' GROUP BY 1, 2
