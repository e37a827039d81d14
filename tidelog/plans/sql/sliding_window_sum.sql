-- Sums and counts per key over 10-second event-time windows sliding every 5 seconds.
WITH t AS (SELECT ms - ((ms % 5000) + 5000) % 5000 AS ws, k, v FROM @accepted_timed x),
w AS (SELECT ws - 5000 AS s, k, v FROM t UNION ALL SELECT ws AS s, k, v FROM t)
SELECT make_timestamp(s * 1000) AS window_start, make_timestamp((s + 10000) * 1000) AS window_end, k,
       CAST(SUM(v) AS BIGINT) AS v_sum, COUNT(*) AS rows
FROM w GROUP BY s, k
