SELECT DISTINCT r.id AS reply_id, r.parent_id, r.post_id, p.created_at AS parent_at, r.created_at AS replied_at
FROM comments r JOIN comments p ON p.id = r.parent_id AND p.id <> r.id
WHERE r.created_at BETWEEN p.created_at AND p.created_at + INTERVAL 24 HOURS
