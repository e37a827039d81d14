-- Rows whose 5-second event-time window had closed when they arrived, delay 0.
SELECT seq, ms, k, v FROM @timed_lateness_no_delay t WHERE late
