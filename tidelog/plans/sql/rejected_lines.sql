-- Rejected lines of every raw log, once per seq.
SELECT 'app_log' AS source, seq, line FROM (SELECT DISTINCT ON (seq) seq, line FROM app_log)
WHERE seq NOT IN (SELECT seq FROM @accepted_app_events a)
UNION ALL
SELECT 'access_log', seq, line FROM (SELECT DISTINCT ON (seq) seq, line FROM access_log)
WHERE seq NOT IN (SELECT seq FROM @accepted_traffic t)
UNION ALL
SELECT 'timed_log', seq, line FROM (SELECT DISTINCT ON (seq) seq, line FROM timed_log)
WHERE seq NOT IN (SELECT seq FROM @accepted_timed t)
UNION ALL
SELECT 'pair_lines', seq, line FROM (SELECT DISTINCT ON (seq) seq, line FROM pair_lines)
WHERE seq NOT IN (SELECT seq FROM @accepted_measures m)
