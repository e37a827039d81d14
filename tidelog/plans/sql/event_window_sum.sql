-- On-time sums per key and 5-second event-time window, watermark delay 2 s.
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end, k,
       CAST(SUM(v) AS BIGINT) AS v_sum
FROM @timed_lateness_two_second_delay t WHERE NOT late GROUP BY ws, k
