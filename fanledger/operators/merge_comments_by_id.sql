SELECT DISTINCT id, user_id, post_id, parent_id, body, created_at FROM comments
