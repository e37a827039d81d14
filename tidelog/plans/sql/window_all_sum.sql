-- Sum of all values per 5-second window of arrival time.
SELECT make_timestamp(b) AS window_start, make_timestamp(b + 5000000) AS window_end, CAST(SUM(v) AS BIGINT) AS v_sum
FROM (SELECT (epoch_us(arrived_at) // 5000000) * 5000000 AS b, v FROM @accepted_measures m)
GROUP BY b
