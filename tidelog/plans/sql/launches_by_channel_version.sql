-- Daily launches per channel and app version, with the new-user share.
SELECT CAST(make_timestamp(time * 1000) AS DATE) AS day, channel, version, COUNT(*) AS launches,
       COUNT(*) FILTER (WHERE nu = 1) AS new_launches,
       (COUNT(*) FILTER (WHERE nu = 1))::DOUBLE / COUNT(*) AS new_share
FROM @accepted_app_events e
WHERE event = 'startup' AND time IS NOT NULL
GROUP BY ALL
