-- Watermark in force at each row: max event time of strictly earlier rows minus 2 s.
SELECT seq, ms,
       MAX(ms) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS watermark
FROM @accepted_timed t
