-- The hash store after publishing each website's total to hash traffic_total.
WITH t AS (SELECT website, CAST(SUM(consume) AS BIGINT) AS total FROM @accepted_traffic x GROUP BY website)
SELECT hash, field, value FROM kv_store k
WHERE NOT (hash = 'traffic_total' AND field IN (SELECT website FROM t))
UNION ALL
SELECT 'traffic_total', website, CAST(total AS VARCHAR) FROM t
