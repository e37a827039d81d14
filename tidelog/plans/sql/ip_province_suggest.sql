-- Event IPs without an answer, with the known addresses that share the most leading bits.
WITH e AS (SELECT ip, COUNT(*) AS events FROM @accepted_app_events x WHERE ip <> '' GROUP BY ip),
g AS (SELECT ip, province FROM ip_geo WHERE province <> ''),
n AS (SELECT ip, CASE WHEN regexp_full_match(ip, '((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.|$)){4}') AND ip NOT LIKE '%.'
             THEN list_reduce([CAST(b AS BIGINT) FOR b IN string_split(ip, '.')], lambda a, b: a * 256 + b) END AS n
      FROM (SELECT ip FROM e UNION SELECT ip FROM g)),
p AS (SELECT m.ip, g.province, CASE WHEN a.n = b.n THEN 32 ELSE 31 - CAST(floor(log2(xor(a.n, b.n))) AS INTEGER) END AS bits
      FROM (SELECT ip FROM e WHERE ip NOT IN (SELECT ip FROM g)) m JOIN n a ON a.ip = m.ip CROSS JOIN g JOIN n b ON b.ip = g.ip
      WHERE a.n IS NOT NULL AND b.n IS NOT NULL),
best AS (SELECT ip, MAX(bits) AS bits FROM p GROUP BY ip),
s AS (SELECT p.ip, p.bits, COUNT(*) AS known, CASE WHEN COUNT(DISTINCT province) = 1 THEN MIN(province) END AS province
      FROM p JOIN best ON p.ip = best.ip AND p.bits = best.bits GROUP BY p.ip, p.bits)
SELECT e.ip, e.events, s.bits AS prefix_bits, COALESCE(s.known, 0) AS known_ips, s.province
FROM e LEFT JOIN s ON s.ip = e.ip WHERE e.ip NOT IN (SELECT ip FROM g)
