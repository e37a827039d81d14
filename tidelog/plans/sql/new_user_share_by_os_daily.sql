-- Daily share of launches flagged as new users, per operating system.
SELECT CAST(make_timestamp(time * 1000) AS DATE) AS day, os, COUNT(*) AS launches,
       COUNT(*) FILTER (WHERE nu = 1) AS new_launches,
       (COUNT(*) FILTER (WHERE nu = 1))::DOUBLE / COUNT(*) AS new_share
FROM @accepted_app_events e
WHERE event = 'startup' AND time IS NOT NULL
GROUP BY ALL
