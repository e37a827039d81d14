-- Launch counts per new-user flag.
SELECT nu, COUNT(*) AS n FROM @accepted_app_events e WHERE event = 'startup' GROUP BY nu
