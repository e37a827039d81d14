-- Running launch count per (province, nu) after each kept launch, in arrival order.
WITH k AS (
  SELECT e.seq, e.arrived_at,
         CASE WHEN g.province IS NOT NULL AND g.province <> '' THEN g.province ELSE e.province END AS province, e.nu
  FROM @accepted_app_events e LEFT JOIN ip_geo g ON e.ip = g.ip
  WHERE e.event = 'startup' AND e.ip IS NOT NULL AND e.ip <> '')
SELECT seq, province, nu,
       COUNT(*) OVER (PARTITION BY province, nu ORDER BY arrived_at, seq ROWS UNBOUNDED PRECEDING) AS n
FROM k
