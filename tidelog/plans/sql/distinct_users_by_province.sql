-- Launches and distinct launching users per (province, nu).
SELECT CASE WHEN g.province IS NOT NULL AND g.province <> '' THEN g.province ELSE e.province END AS province,
       e.nu, COUNT(*) AS launches, COUNT(DISTINCT e.uid) AS users
FROM @accepted_app_events e LEFT JOIN ip_geo g ON e.ip = g.ip
WHERE e.event = 'startup' AND e.ip IS NOT NULL AND e.ip <> ''
GROUP BY ALL
