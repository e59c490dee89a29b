SELECT 'payment_methods' AS table_name, count(*) AS rows_read, count(*) FILTER (NOT bad) AS rows_written, count(*) FILTER (bad) AS rows_quarantined
FROM (SELECT id IS NULL OR last4 IS NULL OR brand IS NULL OR holder IS NULL OR expires_on IS NULL OR is_default IS NULL
  OR length(last4) > 4 OR length(brand) > 30 OR length(holder) > 30 OR user_id IS NULL
  OR NOT EXISTS (FROM users u WHERE u.id = user_id) AS bad FROM payment_methods)
UNION ALL
SELECT 'texts', count(*), count(*) FILTER (NOT bad), count(*) FILTER (bad)
FROM (SELECT content_html IS NULL OR free_summary IS NULL OR length(free_summary) > 500 OR post_id IS NULL
  OR NOT EXISTS (FROM posts p WHERE p.id = post_id) AS bad FROM texts)
UNION ALL
SELECT 'images', count(*), count(*) FILTER (NOT bad), count(*) FILTER (bad)
FROM (SELECT width IS NULL OR height IS NULL OR format IS NULL OR image_url IS NULL OR length(format) > 30
  OR coalesce(length(alt_text), 0) > 255 OR length(image_url) > 100 OR post_id IS NULL
  OR NOT EXISTS (FROM posts p WHERE p.id = post_id) AS bad FROM images)
