-- Distinct users and events per UTC day of event time.
SELECT CAST(make_timestamp(time * 1000) AS DATE) AS day, COUNT(DISTINCT uid) AS users, COUNT(*) AS events
FROM @accepted_app_events e
WHERE uid IS NOT NULL AND time IS NOT NULL
GROUP BY ALL
