SELECT p.creator_id,
       CASE upper(trim(v.resolution)) WHEN '720P' THEN '720p' WHEN '1080P' THEN '1080p' WHEN '4K' THEN '4K' ELSE upper(trim(v.resolution)) END AS resolution_key,
       count(*) AS videos, sum(v.duration_s) AS seconds,
       CAST(CAST((sum(v.duration_s * CASE WHEN lower(trim(v.resolution)) = '4k' THEN 50 WHEN lower(trim(v.resolution)) = '1080p' THEN 10 ELSE 5 END) + 30) // 60 AS DECIMAL(20,0)) * 0.01 AS DECIMAL(20,2)) AS est_gb
FROM videos v JOIN posts p ON p.id = v.post_id GROUP BY 1, 2
