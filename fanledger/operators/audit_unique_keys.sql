SELECT 'users' AS table_name, 'id' AS key_name, count(*) FILTER (WHERE n > 1) AS repeated_values, coalesce(sum(n), 0) - count(*) AS extra_rows FROM (SELECT id, count(*) AS n FROM users GROUP BY ALL) g
UNION ALL
SELECT 'users' AS table_name, 'nickname' AS key_name, count(*) FILTER (WHERE n > 1) AS repeated_values, coalesce(sum(n), 0) - count(*) AS extra_rows FROM (SELECT lower(rtrim(nickname)), count(*) AS n FROM users GROUP BY ALL) g
UNION ALL
SELECT 'categories' AS table_name, 'id' AS key_name, count(*) FILTER (WHERE n > 1) AS repeated_values, coalesce(sum(n), 0) - count(*) AS extra_rows FROM (SELECT id, count(*) AS n FROM categories GROUP BY ALL) g
UNION ALL
SELECT 'creators' AS table_name, 'user_id' AS key_name, count(*) FILTER (WHERE n > 1) AS repeated_values, coalesce(sum(n), 0) - count(*) AS extra_rows FROM (SELECT user_id, count(*) AS n FROM creators GROUP BY ALL) g
UNION ALL
SELECT 'tiers' AS table_name, 'id' AS key_name, count(*) FILTER (WHERE n > 1) AS repeated_values, coalesce(sum(n), 0) - count(*) AS extra_rows FROM (SELECT id, count(*) AS n FROM tiers GROUP BY ALL) g
UNION ALL
SELECT 'subscriptions' AS table_name, 'id' AS key_name, count(*) FILTER (WHERE n > 1) AS repeated_values, coalesce(sum(n), 0) - count(*) AS extra_rows FROM (SELECT id, count(*) AS n FROM subscriptions GROUP BY ALL) g
UNION ALL
SELECT 'invoices' AS table_name, 'id' AS key_name, count(*) FILTER (WHERE n > 1) AS repeated_values, coalesce(sum(n), 0) - count(*) AS extra_rows FROM (SELECT id, count(*) AS n FROM invoices GROUP BY ALL) g
UNION ALL
SELECT 'posts' AS table_name, 'id' AS key_name, count(*) FILTER (WHERE n > 1) AS repeated_values, coalesce(sum(n), 0) - count(*) AS extra_rows FROM (SELECT id, count(*) AS n FROM posts GROUP BY ALL) g
UNION ALL
SELECT 'videos' AS table_name, 'post_id' AS key_name, count(*) FILTER (WHERE n > 1) AS repeated_values, coalesce(sum(n), 0) - count(*) AS extra_rows FROM (SELECT post_id, count(*) AS n FROM videos GROUP BY ALL) g
UNION ALL
SELECT 'comments' AS table_name, 'id' AS key_name, count(*) FILTER (WHERE n > 1) AS repeated_values, coalesce(sum(n), 0) - count(*) AS extra_rows FROM (SELECT id, count(*) AS n FROM comments GROUP BY ALL) g
UNION ALL
SELECT 'reactions' AS table_name, 'user_id,post_id' AS key_name, count(*) FILTER (WHERE n > 1) AS repeated_values, coalesce(sum(n), 0) - count(*) AS extra_rows FROM (SELECT user_id, post_id, count(*) AS n FROM reactions GROUP BY ALL) g
UNION ALL
SELECT 'tags' AS table_name, 'id' AS key_name, count(*) FILTER (WHERE n > 1) AS repeated_values, coalesce(sum(n), 0) - count(*) AS extra_rows FROM (SELECT id, count(*) AS n FROM tags GROUP BY ALL) g
UNION ALL
SELECT 'post_tags' AS table_name, 'post_id,tag_id' AS key_name, count(*) FILTER (WHERE n > 1) AS repeated_values, coalesce(sum(n), 0) - count(*) AS extra_rows FROM (SELECT post_id, tag_id, count(*) AS n FROM post_tags GROUP BY ALL) g
