-- Window sums as reported on time (watermark delay 0) and as corrected by late rows.
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end, k,
       CAST(SUM(v) FILTER (WHERE NOT late) AS BIGINT) AS reported,
       COUNT(*) FILTER (WHERE late) AS late_rows, CAST(SUM(v) AS BIGINT) AS corrected
FROM @timed_lateness_no_delay t GROUP BY ws, k
