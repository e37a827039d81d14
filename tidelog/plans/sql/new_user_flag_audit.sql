-- New-user flags of launches against the first launch day of each user.
WITH l AS (SELECT uid, nu = 1 IS TRUE AS flagged, CAST(make_timestamp(time * 1000) AS DATE) AS day
           FROM @accepted_app_events x
           WHERE event = 'startup' AND uid IS NOT NULL AND time BETWEEN -62135596800000 AND 253402300799999),
f AS (SELECT uid, MIN(day) AS first_day FROM l GROUP BY uid),
m AS (SELECT l.uid, first_day FROM l JOIN f ON f.uid = l.uid WHERE day = first_day GROUP BY l.uid, first_day HAVING NOT bool_or(flagged))
SELECT day, COUNT(*) AS launches, COUNT(*) FILTER (WHERE flagged) AS flagged_new,
       COUNT(*) FILTER (WHERE flagged AND first_day < day) AS wrongly_new,
       (SELECT COUNT(*) FROM m WHERE m.first_day = day) AS missed_new
FROM l JOIN f ON f.uid = l.uid GROUP BY day
