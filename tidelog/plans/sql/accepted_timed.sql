-- Accepted timed rows, one per seq: ms,k,v with integer checks.
WITH lines AS (SELECT DISTINCT ON (seq) seq, arrived_at, line FROM timed_log),
f AS (
  SELECT seq, arrived_at,
         CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM lines)
SELECT seq, arrived_at, TRY_CAST(f[1] AS BIGINT) AS ms, make_timestamp(TRY_CAST(f[1] AS BIGINT) * 1000) AS event_time,
       f[2] AS k, TRY_CAST(f[3] AS INTEGER) AS v
FROM f
WHERE len(f) >= 3
  AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
