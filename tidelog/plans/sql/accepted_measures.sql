-- Accepted measure rows, one per seq: a bare 32-bit integer (no key) or k,v.
WITH lines AS (SELECT DISTINCT ON (seq) seq, arrived_at, line FROM pair_lines),
p AS (
  SELECT seq, arrived_at, line,
         regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL AS bare,
         CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM lines)
SELECT seq, arrived_at,
       CASE WHEN bare THEN NULL ELSE f[1] END AS k,
       CASE WHEN bare THEN TRY_CAST(line AS INTEGER) ELSE TRY_CAST(f[2] AS INTEGER) END AS v
FROM p
WHERE bare OR (len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL)
