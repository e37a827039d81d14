-- Values folded by addition per key and 5-second window of arrival time.
SELECT make_timestamp(b) AS window_start, make_timestamp(b + 5000000) AS window_end, k, CAST(SUM(v) AS BIGINT) AS v
FROM (SELECT (epoch_us(arrived_at) // 5000000) * 5000000 AS b, k, v FROM @accepted_measures m WHERE k IS NOT NULL)
GROUP BY b, k
