-- Launch counts per operating system and new-user flag.
SELECT os, nu, COUNT(*) AS n FROM @accepted_app_events e WHERE event = 'startup' GROUP BY os, nu
