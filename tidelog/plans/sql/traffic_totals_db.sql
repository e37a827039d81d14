-- The site table after overwriting each website's total by domain (inserting new ones).
WITH t AS (SELECT website, CAST(SUM(consume) AS BIGINT) AS total FROM @accepted_traffic x GROUP BY website)
SELECT s.domain, CAST(CASE WHEN t.website IS NOT NULL THEN t.total ELSE s.consume END AS BIGINT) AS consume
FROM site_totals s LEFT JOIN t ON s.domain = t.website
UNION ALL
SELECT website, total FROM t WHERE website NOT IN (SELECT domain FROM site_totals)
