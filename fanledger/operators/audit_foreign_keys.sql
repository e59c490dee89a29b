SELECT 'creators.user_id->users.id' AS relation, count(*) AS orphans FROM creators x WHERE x.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users y WHERE y.id = x.user_id)
UNION ALL
SELECT 'creators.category_id->categories.id' AS relation, count(*) AS orphans FROM creators x WHERE x.category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM categories y WHERE y.id = x.category_id)
UNION ALL
SELECT 'tiers.creator_id->creators.user_id' AS relation, count(*) AS orphans FROM tiers x WHERE x.creator_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM creators y WHERE y.user_id = x.creator_id)
UNION ALL
SELECT 'subscriptions.user_id->users.id' AS relation, count(*) AS orphans FROM subscriptions x WHERE x.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users y WHERE y.id = x.user_id)
UNION ALL
SELECT 'subscriptions.tier_id->tiers.id' AS relation, count(*) AS orphans FROM subscriptions x WHERE x.tier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tiers y WHERE y.id = x.tier_id)
UNION ALL
SELECT 'invoices.subscription_id->subscriptions.id' AS relation, count(*) AS orphans FROM invoices x WHERE x.subscription_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM subscriptions y WHERE y.id = x.subscription_id)
UNION ALL
SELECT 'posts.creator_id->creators.user_id' AS relation, count(*) AS orphans FROM posts x WHERE x.creator_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM creators y WHERE y.user_id = x.creator_id)
UNION ALL
SELECT 'videos.post_id->posts.id' AS relation, count(*) AS orphans FROM videos x WHERE x.post_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM posts y WHERE y.id = x.post_id)
UNION ALL
SELECT 'comments.user_id->users.id' AS relation, count(*) AS orphans FROM comments x WHERE x.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users y WHERE y.id = x.user_id)
UNION ALL
SELECT 'comments.post_id->posts.id' AS relation, count(*) AS orphans FROM comments x WHERE x.post_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM posts y WHERE y.id = x.post_id)
UNION ALL
SELECT 'comments.parent_id->comments.id' AS relation, count(*) AS orphans FROM comments x WHERE x.parent_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM comments y WHERE y.id = x.parent_id)
UNION ALL
SELECT 'reactions.user_id->users.id' AS relation, count(*) AS orphans FROM reactions x WHERE x.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users y WHERE y.id = x.user_id)
UNION ALL
SELECT 'reactions.post_id->posts.id' AS relation, count(*) AS orphans FROM reactions x WHERE x.post_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM posts y WHERE y.id = x.post_id)
UNION ALL
SELECT 'reactions.reaction_type_id->reaction_types.id' AS relation, count(*) AS orphans FROM reactions x WHERE x.reaction_type_id IS NOT NULL AND x.reaction_type_id NOT BETWEEN 1 AND 7
UNION ALL
SELECT 'post_tags.post_id->posts.id' AS relation, count(*) AS orphans FROM post_tags x WHERE x.post_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM posts y WHERE y.id = x.post_id)
UNION ALL
SELECT 'post_tags.tag_id->tags.id' AS relation, count(*) AS orphans FROM post_tags x WHERE x.tag_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tags y WHERE y.id = x.tag_id)
