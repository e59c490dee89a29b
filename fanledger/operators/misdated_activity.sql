WITH i AS (SELECT 'comment' AS source, post_id, created_at AS ts FROM (SELECT DISTINCT id, post_id, created_at FROM comments)
      UNION ALL SELECT 'reaction', post_id, reacted_at FROM (SELECT DISTINCT * FROM reactions)),
j AS (SELECT i.*, p.published_at FROM i JOIN posts p ON p.id = i.post_id)
SELECT s.source, pr.problem, (SELECT count(*) FROM j WHERE j.source = s.source AND
   CASE WHEN pr.problem = 'before_post' THEN j.ts < j.published_at ELSE j.ts > TIMESTAMP '2026-07-15 00:00:00' END) AS rows
FROM (VALUES ('comment'), ('reaction')) s(source), (VALUES ('before_post'), ('after_as_of')) pr(problem)
