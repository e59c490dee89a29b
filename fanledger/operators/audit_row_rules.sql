SELECT 'users' AS table_name, 'id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE id IS NULL) AS violations FROM users
UNION ALL
SELECT 'users' AS table_name, 'email' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE email IS NULL) AS violations FROM users
UNION ALL
SELECT 'users' AS table_name, 'password_hash' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE password_hash IS NULL) AS violations FROM users
UNION ALL
SELECT 'users' AS table_name, 'nickname' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE nickname IS NULL) AS violations FROM users
UNION ALL
SELECT 'users' AS table_name, 'registered_at' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE registered_at IS NULL) AS violations FROM users
UNION ALL
SELECT 'users' AS table_name, 'birth_date' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE birth_date IS NULL) AS violations FROM users
UNION ALL
SELECT 'users' AS table_name, 'country' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE country IS NULL) AS violations FROM users
UNION ALL
SELECT 'users' AS table_name, 'is_active' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE is_active IS NULL) AS violations FROM users
UNION ALL
SELECT 'users', 'email', 'max_length', count(*) FILTER (WHERE length(email) > 320) FROM users
UNION ALL
SELECT 'users', 'password_hash', 'max_length', count(*) FILTER (WHERE length(password_hash) > 60) FROM users
UNION ALL
SELECT 'users', 'nickname', 'max_length', count(*) FILTER (WHERE length(nickname) > 50) FROM users
UNION ALL
SELECT 'users', 'country', 'max_length', count(*) FILTER (WHERE length(country) > 50) FROM users
UNION ALL
SELECT 'users', 'email', 'check', count(*) FILTER (WHERE NOT (email LIKE '%_@__%.__%')) FROM users
UNION ALL
SELECT 'categories' AS table_name, 'id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE id IS NULL) AS violations FROM categories
UNION ALL
SELECT 'categories' AS table_name, 'name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE name IS NULL) AS violations FROM categories
UNION ALL
SELECT 'categories' AS table_name, 'description' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE description IS NULL) AS violations FROM categories
UNION ALL
SELECT 'categories', 'name', 'max_length', count(*) FILTER (WHERE length(name) > 50) FROM categories
UNION ALL
SELECT 'categories', 'description', 'max_length', count(*) FILTER (WHERE length(description) > 320) FROM categories
UNION ALL
SELECT 'creators' AS table_name, 'user_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE user_id IS NULL) AS violations FROM creators
UNION ALL
SELECT 'creators' AS table_name, 'bio' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE bio IS NULL) AS violations FROM creators
UNION ALL
SELECT 'creators' AS table_name, 'bank_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE bank_name IS NULL) AS violations FROM creators
UNION ALL
SELECT 'creators' AS table_name, 'bank_account' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE bank_account IS NULL) AS violations FROM creators
UNION ALL
SELECT 'creators' AS table_name, 'is_nsfw' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE is_nsfw IS NULL) AS violations FROM creators
UNION ALL
SELECT 'creators' AS table_name, 'category_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE category_id IS NULL) AS violations FROM creators
UNION ALL
SELECT 'creators', 'bio', 'max_length', count(*) FILTER (WHERE length(bio) > 320) FROM creators
UNION ALL
SELECT 'creators', 'bank_name', 'max_length', count(*) FILTER (WHERE length(bank_name) > 50) FROM creators
UNION ALL
SELECT 'creators', 'bank_account', 'max_length', count(*) FILTER (WHERE length(bank_account) > 50) FROM creators
UNION ALL
SELECT 'tiers' AS table_name, 'id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE id IS NULL) AS violations FROM tiers
UNION ALL
SELECT 'tiers' AS table_name, 'creator_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE creator_id IS NULL) AS violations FROM tiers
UNION ALL
SELECT 'tiers' AS table_name, 'name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE name IS NULL) AS violations FROM tiers
UNION ALL
SELECT 'tiers' AS table_name, 'description' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE description IS NULL) AS violations FROM tiers
UNION ALL
SELECT 'tiers' AS table_name, 'price' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE price IS NULL) AS violations FROM tiers
UNION ALL
SELECT 'tiers' AS table_name, 'is_active' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE is_active IS NULL) AS violations FROM tiers
UNION ALL
SELECT 'tiers' AS table_name, 'tier_rank' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE tier_rank IS NULL) AS violations FROM tiers
UNION ALL
SELECT 'tiers', 'name', 'max_length', count(*) FILTER (WHERE length(name) > 50) FROM tiers
UNION ALL
SELECT 'tiers', 'description', 'max_length', count(*) FILTER (WHERE length(description) > 320) FROM tiers
UNION ALL
SELECT 'tiers', 'price', 'check', count(*) FILTER (WHERE price < 0) FROM tiers
UNION ALL
SELECT 'subscriptions' AS table_name, 'id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE id IS NULL) AS violations FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'user_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE user_id IS NULL) AS violations FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'tier_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE tier_id IS NULL) AS violations FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'start_date' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE start_date IS NULL) AS violations FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'end_date' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE end_date IS NULL) AS violations FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'status' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE status IS NULL) AS violations FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'agreed_price' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE agreed_price IS NULL) AS violations FROM subscriptions
UNION ALL
SELECT 'subscriptions', 'status', 'max_length', count(*) FILTER (WHERE length(status) > 9) FROM subscriptions
UNION ALL
SELECT 'subscriptions', 'agreed_price', 'check', count(*) FILTER (WHERE agreed_price < 0) FROM subscriptions
UNION ALL
SELECT 'subscriptions', 'status', 'check', count(*) FILTER (WHERE lower(rtrim(status)) NOT IN ('activa','cancelada','vencida')) FROM subscriptions
UNION ALL
SELECT 'invoices' AS table_name, 'id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE id IS NULL) AS violations FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'subscription_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE subscription_id IS NULL) AS violations FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'transaction_code' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE transaction_code IS NULL) AS violations FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'issued_at' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE issued_at IS NULL) AS violations FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'subtotal' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE subtotal IS NULL) AS violations FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'tax' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE tax IS NULL) AS violations FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'total' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE total IS NULL) AS violations FROM invoices
UNION ALL
SELECT 'invoices', 'subtotal', 'check', count(*) FILTER (WHERE subtotal < 0) FROM invoices
UNION ALL
SELECT 'invoices', 'tax', 'check', count(*) FILTER (WHERE tax < 0) FROM invoices
UNION ALL
SELECT 'invoices', 'total', 'check', count(*) FILTER (WHERE total < 0) FROM invoices
UNION ALL
SELECT 'posts' AS table_name, 'id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE id IS NULL) AS violations FROM posts
UNION ALL
SELECT 'posts' AS table_name, 'creator_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE creator_id IS NULL) AS violations FROM posts
UNION ALL
SELECT 'posts' AS table_name, 'title' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE title IS NULL) AS violations FROM posts
UNION ALL
SELECT 'posts' AS table_name, 'published_at' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE published_at IS NULL) AS violations FROM posts
UNION ALL
SELECT 'posts' AS table_name, 'is_public' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE is_public IS NULL) AS violations FROM posts
UNION ALL
SELECT 'posts' AS table_name, 'content_type' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE content_type IS NULL) AS violations FROM posts
UNION ALL
SELECT 'posts', 'title', 'max_length', count(*) FILTER (WHERE length(title) > 60) FROM posts
UNION ALL
SELECT 'posts', 'content_type', 'max_length', count(*) FILTER (WHERE length(content_type) > 6) FROM posts
UNION ALL
SELECT 'posts', 'content_type', 'check', count(*) FILTER (WHERE upper(rtrim(content_type)) NOT IN ('VIDEO','TEXTO','IMAGEN')) FROM posts
UNION ALL
SELECT 'videos' AS table_name, 'post_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE post_id IS NULL) AS violations FROM videos
UNION ALL
SELECT 'videos' AS table_name, 'duration_s' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE duration_s IS NULL) AS violations FROM videos
UNION ALL
SELECT 'videos' AS table_name, 'resolution' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE resolution IS NULL) AS violations FROM videos
UNION ALL
SELECT 'videos' AS table_name, 'stream_url' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE stream_url IS NULL) AS violations FROM videos
UNION ALL
SELECT 'videos', 'resolution', 'max_length', count(*) FILTER (WHERE length(resolution) > 5) FROM videos
UNION ALL
SELECT 'videos', 'stream_url', 'max_length', count(*) FILTER (WHERE length(stream_url) > 100) FROM videos
UNION ALL
SELECT 'videos', 'resolution', 'check', count(*) FILTER (WHERE lower(rtrim(resolution)) NOT IN ('720p','1080p','4k')) FROM videos
UNION ALL
SELECT 'comments' AS table_name, 'id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE id IS NULL) AS violations FROM comments
UNION ALL
SELECT 'comments' AS table_name, 'user_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE user_id IS NULL) AS violations FROM comments
UNION ALL
SELECT 'comments' AS table_name, 'post_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE post_id IS NULL) AS violations FROM comments
UNION ALL
SELECT 'comments' AS table_name, 'body' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE body IS NULL) AS violations FROM comments
UNION ALL
SELECT 'comments' AS table_name, 'created_at' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE created_at IS NULL) AS violations FROM comments
UNION ALL
SELECT 'comments', 'body', 'max_length', count(*) FILTER (WHERE length(body) > 255) FROM comments
UNION ALL
SELECT 'tags' AS table_name, 'id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE id IS NULL) AS violations FROM tags
UNION ALL
SELECT 'tags' AS table_name, 'name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE name IS NULL) AS violations FROM tags
UNION ALL
SELECT 'tags', 'name', 'max_length', count(*) FILTER (WHERE length(name) > 30) FROM tags
