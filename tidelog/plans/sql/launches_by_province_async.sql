-- Launch counts per province from the always-overwriting lookup (no empty-IP filter).
SELECT g.province AS province, e.nu, COUNT(*) AS n
FROM @accepted_app_events e LEFT JOIN ip_geo g ON e.ip = g.ip
WHERE e.event = 'startup'
GROUP BY ALL
