-- Lines of both logs, one per distinct seq in each, duplicates kept.
SELECT line FROM (SELECT DISTINCT ON (seq) seq, line FROM word_lines)
UNION ALL
SELECT line FROM (SELECT DISTINCT ON (seq) seq, line FROM access_log)
