-- Maximum value per 5-second window of arrival time, with a labelled line.
SELECT make_timestamp(b) AS window_start, make_timestamp(b + 5000000) AS window_end, MAX(v) AS max_v,
       '全量最大数为：' || CAST(MAX(v) AS VARCHAR) AS text
FROM (SELECT (epoch_us(arrived_at) // 5000000) * 5000000 AS b, v FROM @accepted_measures m)
GROUP BY b
