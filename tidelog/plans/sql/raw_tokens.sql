-- Raw comma-separated tokens of each distinct word line, with 0-based positions.
WITH lines AS (SELECT DISTINCT ON (seq) seq, arrived_at, line FROM word_lines),
f AS (SELECT seq, arrived_at,
             CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[]
                  ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
      FROM lines)
SELECT seq, arrived_at, CAST(generate_subscripts(f, 1) - 1 AS INTEGER) AS pos, unnest(f) AS token FROM f
