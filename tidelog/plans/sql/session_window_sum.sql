-- Per-key event-time sessions closed by a gap of more than 30 seconds.
WITH t AS (SELECT seq, ms, k, v FROM @accepted_timed x),
f AS (SELECT *, CASE WHEN LAG(ms) OVER w IS NULL OR ms - LAG(ms) OVER w > 30000 THEN 1 ELSE 0 END AS s
      FROM t WINDOW w AS (PARTITION BY k ORDER BY ms, seq)),
g AS (SELECT *, SUM(s) OVER (PARTITION BY k ORDER BY ms, seq ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT k, make_timestamp(MIN(ms) * 1000) AS session_start, make_timestamp((MAX(ms) + 30000) * 1000) AS session_end,
       COUNT(*) AS rows, CAST(SUM(v) AS BIGINT) AS v_sum
FROM g GROUP BY k, sid
