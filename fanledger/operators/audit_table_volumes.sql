SELECT 'users' AS table_name, count(*) AS row_count, 250 AS minimum, count(*) >= 250 AS ok FROM users
UNION ALL
SELECT 'categories' AS table_name, count(*) AS row_count, 0 AS minimum, count(*) >= 0 AS ok FROM categories
UNION ALL
SELECT 'creators' AS table_name, count(*) AS row_count, 20 AS minimum, count(*) >= 20 AS ok FROM creators
UNION ALL
SELECT 'tiers' AS table_name, count(*) AS row_count, 0 AS minimum, count(*) >= 0 AS ok FROM tiers
UNION ALL
SELECT 'subscriptions' AS table_name, count(*) AS row_count, 500 AS minimum, count(*) >= 500 AS ok FROM subscriptions
UNION ALL
SELECT 'invoices' AS table_name, count(*) AS row_count, 0 AS minimum, count(*) >= 0 AS ok FROM invoices
UNION ALL
SELECT 'posts' AS table_name, count(*) AS row_count, 800 AS minimum, count(*) >= 800 AS ok FROM posts
UNION ALL
SELECT 'videos' AS table_name, count(*) AS row_count, 0 AS minimum, count(*) >= 0 AS ok FROM videos
UNION ALL
SELECT 'comments' AS table_name, count(*) AS row_count, 1000 AS minimum, count(*) >= 1000 AS ok FROM comments
UNION ALL
SELECT 'reactions' AS table_name, count(*) AS row_count, 1500 AS minimum, count(*) >= 1500 AS ok FROM reactions
UNION ALL
SELECT 'tags' AS table_name, count(*) AS row_count, 50 AS minimum, count(*) >= 50 AS ok FROM tags
UNION ALL
SELECT 'post_tags' AS table_name, count(*) AS row_count, 0 AS minimum, count(*) >= 0 AS ok FROM post_tags
