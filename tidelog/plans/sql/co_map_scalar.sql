-- Word lines upper-cased and pair values times ten, as one text column.
-- Full case mapping turns 'ß' into 'SS'; DuckDB's upper() maps it to one letter, so it
-- is expanded first.
SELECT upper(replace(line, 'ß', 'SS')) AS value FROM (SELECT DISTINCT ON (seq) seq, line FROM word_lines)
UNION ALL
SELECT CAST(v * 10 AS VARCHAR) FROM (SELECT DISTINCT ON (seq) seq, v FROM long_pairs) WHERE v IS NOT NULL
