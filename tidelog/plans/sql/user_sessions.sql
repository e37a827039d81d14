-- Per-user sessions of event time separated by more than 30 minutes.
WITH e AS (SELECT seq, uid, time, event FROM @accepted_app_events x WHERE uid IS NOT NULL AND time IS NOT NULL),
f AS (SELECT *, CASE WHEN LAG(time) OVER w IS NULL OR time - LAG(time) OVER w > 1800000 THEN 1 ELSE 0 END AS s
      FROM e WINDOW w AS (PARTITION BY uid ORDER BY time, seq)),
g AS (SELECT *, SUM(s) OVER (PARTITION BY uid ORDER BY time, seq ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT uid, make_timestamp(MIN(time) * 1000) AS session_start, make_timestamp(MAX(time) * 1000) AS session_end,
       COUNT(*) AS events, COUNT(*) FILTER (WHERE event = 'startup') AS launches
FROM g GROUP BY uid, sid
