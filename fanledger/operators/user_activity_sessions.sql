WITH e AS (SELECT user_id, created_at AS ts, 1 AS c, 0 AS r FROM (SELECT DISTINCT id, user_id, created_at FROM comments)
      UNION ALL SELECT user_id, reacted_at, 0, 1 FROM (SELECT DISTINCT * FROM reactions)),
f AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts > lag(ts) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
g AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY ts, new DESC ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, sum(c) AS comments, sum(r) AS reactions FROM g GROUP BY user_id, sid
