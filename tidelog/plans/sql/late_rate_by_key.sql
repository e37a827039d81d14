-- Per key: rows, late rows at delay 0 and the late share.
SELECT k, COUNT(*) AS rows, COUNT(*) FILTER (WHERE late) AS late,
       (COUNT(*) FILTER (WHERE late))::DOUBLE / COUNT(*) AS late_share
FROM @timed_lateness_no_delay t GROUP BY k
