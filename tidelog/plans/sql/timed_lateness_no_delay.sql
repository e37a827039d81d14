-- Timed rows with their 5-second window start and lateness at watermark delay 0.
WITH t AS (
  SELECT seq, arrived_at, ms, k, v,
         MAX(ms) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM @accepted_timed x)
SELECT *, ms - ((ms % 5000) + 5000) % 5000 AS ws,
       COALESCE(ms - ((ms % 5000) + 5000) % 5000 + 4999 <= prior, false) AS late
FROM t
