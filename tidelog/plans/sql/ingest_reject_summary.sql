-- Accepted and rejected distinct lines per raw log.
SELECT 'app_log' AS source, (SELECT COUNT(DISTINCT seq) FROM app_log) AS lines,
       (SELECT COUNT(*) FROM @accepted_app_events a) AS accepted,
       (SELECT COUNT(DISTINCT seq) FROM app_log) - (SELECT COUNT(*) FROM @accepted_app_events a) AS rejected
UNION ALL
SELECT 'access_log', (SELECT COUNT(DISTINCT seq) FROM access_log), (SELECT COUNT(*) FROM @accepted_traffic t),
       (SELECT COUNT(DISTINCT seq) FROM access_log) - (SELECT COUNT(*) FROM @accepted_traffic t)
UNION ALL
SELECT 'timed_log', (SELECT COUNT(DISTINCT seq) FROM timed_log), (SELECT COUNT(*) FROM @accepted_timed t),
       (SELECT COUNT(DISTINCT seq) FROM timed_log) - (SELECT COUNT(*) FROM @accepted_timed t)
UNION ALL
SELECT 'pair_lines', (SELECT COUNT(DISTINCT seq) FROM pair_lines), (SELECT COUNT(*) FROM @accepted_measures m),
       (SELECT COUNT(DISTINCT seq) FROM pair_lines) - (SELECT COUNT(*) FROM @accepted_measures m)
