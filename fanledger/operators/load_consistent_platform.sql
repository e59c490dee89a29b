WITH RECURSIVE u AS (SELECT * FROM main.users WHERE id IS NOT NULL AND email IS NOT NULL AND password_hash IS NOT NULL AND nickname IS NOT NULL AND birth_date IS NOT NULL AND country IS NOT NULL AND is_active IS NOT NULL AND email LIKE '%_@__%.__%'),
users_1 AS (SELECT * FROM u WHERE id IN (SELECT min(id) FROM u GROUP BY lower(rtrim(nickname)))),
categories_1 AS (SELECT * FROM main.categories WHERE id IS NOT NULL AND name IS NOT NULL AND description IS NOT NULL),
creators_1 AS (SELECT * FROM main.creators WHERE user_id IS NOT NULL AND bio IS NOT NULL AND bank_name IS NOT NULL AND bank_account IS NOT NULL AND is_nsfw IS NOT NULL AND category_id IS NOT NULL),
tiers_1 AS (SELECT * FROM main.tiers WHERE id IS NOT NULL AND creator_id IS NOT NULL AND name IS NOT NULL AND description IS NOT NULL AND price IS NOT NULL AND is_active IS NOT NULL AND tier_rank IS NOT NULL AND price >= 0),
subscriptions_1 AS (SELECT * FROM main.subscriptions WHERE id IS NOT NULL AND user_id IS NOT NULL AND tier_id IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL AND status IS NOT NULL AND agreed_price IS NOT NULL AND lower(trim(status)) IN ('activa', 'cancelada', 'vencida') AND agreed_price >= 0),
invoices_1 AS (SELECT * FROM main.invoices WHERE id IS NOT NULL AND subscription_id IS NOT NULL AND transaction_code IS NOT NULL AND issued_at IS NOT NULL AND subtotal IS NOT NULL AND tax IS NOT NULL AND total IS NOT NULL AND subtotal >= 0 AND tax >= 0 AND total >= 0),
posts_1 AS (SELECT * FROM main.posts WHERE id IS NOT NULL AND creator_id IS NOT NULL AND title IS NOT NULL AND published_at IS NOT NULL AND is_public IS NOT NULL AND content_type IS NOT NULL AND lower(trim(content_type)) IN ('video', 'texto', 'imagen')),
videos_1 AS (SELECT * FROM main.videos WHERE post_id IS NOT NULL AND duration_s IS NOT NULL AND resolution IS NOT NULL AND stream_url IS NOT NULL AND lower(trim(resolution)) IN ('720p', '1080p', '4k')),
comments_1 AS (SELECT * FROM main.comments WHERE id IS NOT NULL AND user_id IS NOT NULL AND post_id IS NOT NULL AND body IS NOT NULL AND created_at IS NOT NULL),
reactions_1 AS (SELECT * FROM main.reactions WHERE user_id IS NOT NULL AND post_id IS NOT NULL AND reaction_type_id IS NOT NULL AND reacted_at IS NOT NULL),
tags_1 AS (SELECT * FROM main.tags WHERE id IS NOT NULL AND name IS NOT NULL),
post_tags_1 AS (SELECT * FROM main.post_tags WHERE post_id IS NOT NULL AND tag_id IS NOT NULL),
payment_methods_1 AS (SELECT * FROM main.payment_methods WHERE id IS NOT NULL AND user_id IS NOT NULL AND last4 IS NOT NULL AND brand IS NOT NULL AND holder IS NOT NULL AND expires_on IS NOT NULL AND is_default IS NOT NULL AND coalesce(length(last4), 0) <= 4 AND coalesce(length(brand), 0) <= 30 AND coalesce(length(holder), 0) <= 30 AND user_id IN (SELECT id FROM main.users WHERE id IS NOT NULL)),
texts_1 AS (SELECT * FROM main.texts WHERE post_id IS NOT NULL AND content_html IS NOT NULL AND free_summary IS NOT NULL AND coalesce(length(free_summary), 0) <= 500 AND post_id IN (SELECT id FROM main.posts WHERE id IS NOT NULL)),
images_1 AS (SELECT * FROM main.images WHERE post_id IS NOT NULL AND width IS NOT NULL AND height IS NOT NULL AND format IS NOT NULL AND image_url IS NOT NULL AND coalesce(length(format), 0) <= 30 AND coalesce(length(alt_text), 0) <= 255 AND coalesce(length(image_url), 0) <= 100 AND post_id IN (SELECT id FROM main.posts WHERE id IS NOT NULL)),
users_2 AS (SELECT * FROM users_1),
categories_2 AS (SELECT * FROM categories_1),
creators_2 AS (SELECT * FROM creators_1 WHERE user_id IN (SELECT id FROM users_2) AND category_id IN (SELECT id FROM categories_2)),
tiers_2 AS (SELECT * FROM tiers_1 WHERE creator_id IN (SELECT user_id FROM creators_2)),
subscriptions_2 AS (SELECT * FROM subscriptions_1 WHERE user_id IN (SELECT id FROM users_2) AND tier_id IN (SELECT id FROM tiers_2)),
invoices_2 AS (SELECT * FROM invoices_1 WHERE subscription_id IN (SELECT id FROM subscriptions_2)),
posts_2 AS (SELECT * FROM posts_1 WHERE creator_id IN (SELECT user_id FROM creators_2)),
videos_2 AS (SELECT * FROM videos_1 WHERE post_id IN (SELECT id FROM posts_2)),
comments_2a AS (SELECT * FROM comments_1 WHERE user_id IN (SELECT id FROM users_2) AND post_id IN (SELECT id FROM posts_2)),
lost AS (SELECT id FROM comments_2a WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT id FROM comments_2a)
  UNION SELECT c.id FROM comments_2a c JOIN lost ON c.parent_id = lost.id),
comments_2 AS (SELECT * FROM comments_2a WHERE id NOT IN (SELECT id FROM lost)),
reactions_2 AS (SELECT * FROM reactions_1 WHERE user_id IN (SELECT id FROM users_2) AND post_id IN (SELECT id FROM posts_2) AND reaction_type_id BETWEEN 1 AND 7),
tags_2 AS (SELECT * FROM tags_1),
post_tags_2 AS (SELECT * FROM post_tags_1 WHERE post_id IN (SELECT id FROM posts_2) AND tag_id IN (SELECT id FROM tags_2)),
payment_methods_2 AS (SELECT * FROM payment_methods_1 WHERE user_id IN (SELECT id FROM users_2)),
texts_2 AS (SELECT * FROM texts_1 WHERE post_id IN (SELECT id FROM posts_2)),
images_2 AS (SELECT * FROM images_1 WHERE post_id IN (SELECT id FROM posts_2)),
n AS (
  SELECT 'users' AS table_name, (SELECT count(*) FROM main.users) AS a, (SELECT count(*) FROM users_1) AS b, (SELECT count(*) FROM users_2) AS c, (SELECT count(*) FROM users_2) AS d
  UNION ALL SELECT 'categories' AS table_name, (SELECT count(*) FROM main.categories) AS a, (SELECT count(*) FROM categories_1) AS b, (SELECT count(*) FROM categories_2) AS c, (SELECT count(*) FROM categories_2) AS d
  UNION ALL SELECT 'creators' AS table_name, (SELECT count(*) FROM main.creators) AS a, (SELECT count(*) FROM creators_1) AS b, (SELECT count(*) FROM creators_2) AS c, (SELECT count(*) FROM creators_2) AS d
  UNION ALL SELECT 'tiers' AS table_name, (SELECT count(*) FROM main.tiers) AS a, (SELECT count(*) FROM tiers_1) AS b, (SELECT count(*) FROM tiers_2) AS c, (SELECT count(*) FROM tiers_2) AS d
  UNION ALL SELECT 'subscriptions' AS table_name, (SELECT count(*) FROM main.subscriptions) AS a, (SELECT count(*) FROM subscriptions_1) AS b, (SELECT count(*) FROM subscriptions_2) AS c, (SELECT count(*) FROM subscriptions_2) AS d
  UNION ALL SELECT 'invoices' AS table_name, (SELECT count(*) FROM main.invoices) AS a, (SELECT count(*) FROM invoices_1) AS b, (SELECT count(*) FROM invoices_2) AS c, (SELECT count(DISTINCT id) FROM invoices_2) AS d
  UNION ALL SELECT 'posts' AS table_name, (SELECT count(*) FROM main.posts) AS a, (SELECT count(*) FROM posts_1) AS b, (SELECT count(*) FROM posts_2) AS c, (SELECT count(*) FROM posts_2) AS d
  UNION ALL SELECT 'videos' AS table_name, (SELECT count(*) FROM main.videos) AS a, (SELECT count(*) FROM videos_1) AS b, (SELECT count(*) FROM videos_2) AS c, (SELECT count(*) FROM videos_2) AS d
  UNION ALL SELECT 'comments' AS table_name, (SELECT count(*) FROM main.comments) AS a, (SELECT count(*) FROM comments_1) AS b, (SELECT count(*) FROM comments_2) AS c, (SELECT count(DISTINCT id) FROM comments_2) AS d
  UNION ALL SELECT 'reactions' AS table_name, (SELECT count(*) FROM main.reactions) AS a, (SELECT count(*) FROM reactions_1) AS b, (SELECT count(*) FROM reactions_2) AS c, (SELECT count(DISTINCT (user_id, post_id)) FROM reactions_2) AS d
  UNION ALL SELECT 'tags' AS table_name, (SELECT count(*) FROM main.tags) AS a, (SELECT count(*) FROM tags_1) AS b, (SELECT count(*) FROM tags_2) AS c, (SELECT count(*) FROM tags_2) AS d
  UNION ALL SELECT 'post_tags' AS table_name, (SELECT count(*) FROM main.post_tags) AS a, (SELECT count(*) FROM post_tags_1) AS b, (SELECT count(*) FROM post_tags_2) AS c, (SELECT count(DISTINCT (post_id, tag_id)) FROM post_tags_2) AS d
  UNION ALL SELECT 'payment_methods' AS table_name, (SELECT count(*) FROM main.payment_methods) AS a, (SELECT count(*) FROM payment_methods_1) AS b, (SELECT count(*) FROM payment_methods_2) AS c, (SELECT count(*) FROM payment_methods_2) AS d
  UNION ALL SELECT 'texts' AS table_name, (SELECT count(*) FROM main.texts) AS a, (SELECT count(*) FROM texts_1) AS b, (SELECT count(*) FROM texts_2) AS c, (SELECT count(*) FROM texts_2) AS d
  UNION ALL SELECT 'images' AS table_name, (SELECT count(*) FROM main.images) AS a, (SELECT count(*) FROM images_1) AS b, (SELECT count(*) FROM images_2) AS c, (SELECT count(*) FROM images_2) AS d)
SELECT table_name, a AS rows_read, a - b AS refused, b - c AS orphans, c - d AS repeats, d AS rows_stored FROM n
