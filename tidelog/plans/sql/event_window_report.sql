-- On-time sums per key and 5-second event-time window with text bounds, delay 0.
SELECT strftime(make_timestamp(ws * 1000), '%Y-%m-%d %H:%M:%S') AS start,
       strftime(make_timestamp((ws + 5000) * 1000), '%Y-%m-%d %H:%M:%S') AS "end", k,
       CAST(SUM(v) AS BIGINT) AS v_sum
FROM @timed_lateness_no_delay t WHERE NOT late GROUP BY ws, k
