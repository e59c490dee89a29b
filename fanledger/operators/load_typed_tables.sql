SELECT 'users' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (id IS NULL OR email IS NULL OR password_hash IS NULL OR nickname IS NULL OR birth_date IS NULL OR country IS NULL OR is_active IS NULL OR NOT coalesce(email LIKE '%_@__%.__%', true))) AS rows_written, count(*) FILTER (WHERE id IS NULL OR email IS NULL OR password_hash IS NULL OR nickname IS NULL OR birth_date IS NULL OR country IS NULL OR is_active IS NULL OR NOT coalesce(email LIKE '%_@__%.__%', true)) AS rows_quarantined FROM users
UNION ALL
SELECT 'categories' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (id IS NULL OR name IS NULL OR description IS NULL)) AS rows_written, count(*) FILTER (WHERE id IS NULL OR name IS NULL OR description IS NULL) AS rows_quarantined FROM categories
UNION ALL
SELECT 'creators' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (user_id IS NULL OR bio IS NULL OR bank_name IS NULL OR bank_account IS NULL OR is_nsfw IS NULL OR category_id IS NULL)) AS rows_written, count(*) FILTER (WHERE user_id IS NULL OR bio IS NULL OR bank_name IS NULL OR bank_account IS NULL OR is_nsfw IS NULL OR category_id IS NULL) AS rows_quarantined FROM creators
UNION ALL
SELECT 'tiers' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (id IS NULL OR creator_id IS NULL OR name IS NULL OR description IS NULL OR price IS NULL OR is_active IS NULL OR tier_rank IS NULL OR coalesce(price < 0, false))) AS rows_written, count(*) FILTER (WHERE id IS NULL OR creator_id IS NULL OR name IS NULL OR description IS NULL OR price IS NULL OR is_active IS NULL OR tier_rank IS NULL OR coalesce(price < 0, false)) AS rows_quarantined FROM tiers
UNION ALL
SELECT 'subscriptions' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (id IS NULL OR user_id IS NULL OR tier_id IS NULL OR start_date IS NULL OR end_date IS NULL OR status IS NULL OR agreed_price IS NULL OR coalesce(lower(trim(status)) NOT IN ('activa','cancelada','vencida'), false) OR coalesce(agreed_price < 0, false))) AS rows_written, count(*) FILTER (WHERE id IS NULL OR user_id IS NULL OR tier_id IS NULL OR start_date IS NULL OR end_date IS NULL OR status IS NULL OR agreed_price IS NULL OR coalesce(lower(trim(status)) NOT IN ('activa','cancelada','vencida'), false) OR coalesce(agreed_price < 0, false)) AS rows_quarantined FROM subscriptions
UNION ALL
SELECT 'invoices' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (id IS NULL OR subscription_id IS NULL OR transaction_code IS NULL OR issued_at IS NULL OR subtotal IS NULL OR tax IS NULL OR total IS NULL OR coalesce(subtotal < 0, false) OR coalesce(tax < 0, false) OR coalesce(total < 0, false))) AS rows_written, count(*) FILTER (WHERE id IS NULL OR subscription_id IS NULL OR transaction_code IS NULL OR issued_at IS NULL OR subtotal IS NULL OR tax IS NULL OR total IS NULL OR coalesce(subtotal < 0, false) OR coalesce(tax < 0, false) OR coalesce(total < 0, false)) AS rows_quarantined FROM invoices
UNION ALL
SELECT 'posts' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (id IS NULL OR creator_id IS NULL OR title IS NULL OR published_at IS NULL OR is_public IS NULL OR content_type IS NULL OR coalesce(lower(trim(content_type)) NOT IN ('video','texto','imagen'), false))) AS rows_written, count(*) FILTER (WHERE id IS NULL OR creator_id IS NULL OR title IS NULL OR published_at IS NULL OR is_public IS NULL OR content_type IS NULL OR coalesce(lower(trim(content_type)) NOT IN ('video','texto','imagen'), false)) AS rows_quarantined FROM posts
UNION ALL
SELECT 'videos' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (post_id IS NULL OR duration_s IS NULL OR resolution IS NULL OR stream_url IS NULL OR coalesce(lower(trim(resolution)) NOT IN ('720p','1080p','4k'), false))) AS rows_written, count(*) FILTER (WHERE post_id IS NULL OR duration_s IS NULL OR resolution IS NULL OR stream_url IS NULL OR coalesce(lower(trim(resolution)) NOT IN ('720p','1080p','4k'), false)) AS rows_quarantined FROM videos
UNION ALL
SELECT 'comments' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (id IS NULL OR user_id IS NULL OR post_id IS NULL OR body IS NULL OR created_at IS NULL)) AS rows_written, count(*) FILTER (WHERE id IS NULL OR user_id IS NULL OR post_id IS NULL OR body IS NULL OR created_at IS NULL) AS rows_quarantined FROM comments
UNION ALL
SELECT 'reactions' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (user_id IS NULL OR post_id IS NULL OR reaction_type_id IS NULL OR reacted_at IS NULL)) AS rows_written, count(*) FILTER (WHERE user_id IS NULL OR post_id IS NULL OR reaction_type_id IS NULL OR reacted_at IS NULL) AS rows_quarantined FROM reactions
UNION ALL
SELECT 'tags' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (id IS NULL OR name IS NULL)) AS rows_written, count(*) FILTER (WHERE id IS NULL OR name IS NULL) AS rows_quarantined FROM tags
UNION ALL
SELECT 'post_tags' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (post_id IS NULL OR tag_id IS NULL)) AS rows_written, count(*) FILTER (WHERE post_id IS NULL OR tag_id IS NULL) AS rows_quarantined FROM post_tags
