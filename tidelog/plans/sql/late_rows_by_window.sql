-- Per 5-second event-time window and key: rows, late rows (delay 0) and the largest lateness.
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end, k,
       COUNT(*) AS rows, COUNT(*) FILTER (WHERE late) AS late,
       MAX(CASE WHEN late THEN prior - (ws + 4999) END) AS max_late_ms
FROM @timed_lateness_no_delay t GROUP BY ws, k
