-- One row per record: doubled value, constant one, and (k, v) as a record.
SELECT seq, v * 2 AS doubled, 1 AS one, {'k': k, 'v': v} AS rec
FROM (SELECT DISTINCT ON (seq) seq, k, v FROM long_pairs)
