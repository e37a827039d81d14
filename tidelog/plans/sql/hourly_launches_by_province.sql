-- Launch counts per event-time hour, province and nu.
SELECT date_trunc('hour', make_timestamp(e.time * 1000)) AS hour_start,
       CASE WHEN g.province IS NOT NULL AND g.province <> '' THEN g.province ELSE e.province END AS province,
       e.nu, COUNT(*) AS n
FROM @accepted_app_events e LEFT JOIN ip_geo g ON e.ip = g.ip
WHERE e.event = 'startup' AND e.ip IS NOT NULL AND e.ip <> '' AND e.time IS NOT NULL
GROUP BY ALL
