-- Fields of the published hashes: stored value against the value recomputed from the logs.
WITH groups AS (
  SELECT 'traffic_total' AS hash, website AS field, SUM(consume) AS n FROM @accepted_traffic a GROUP BY website
  UNION ALL SELECT 'launches_new_user', COALESCE(CAST(nu AS VARCHAR), 'null'), n FROM @launches_by_new_user b
  UNION ALL SELECT 'launches_os', COALESCE(os, 'null') || COALESCE(CAST(nu AS VARCHAR), 'null'), n FROM @launches_by_os c
  UNION ALL SELECT 'launches_province', COALESCE(province, 'null') || '_' || COALESCE(CAST(nu AS VARCHAR), 'null'), n
  FROM @launches_by_province d),
expected AS (SELECT hash, field, MAX(CAST(CAST(n AS BIGINT) AS VARCHAR)) AS expected FROM groups GROUP BY hash, field),
stored AS (SELECT hash, field, value AS stored FROM kv_store
           WHERE hash IN ('traffic_total', 'launches_new_user', 'launches_os', 'launches_province'))
SELECT hash, field, stored, expected,
       CASE WHEN stored IS NULL THEN 'missing' WHEN expected IS NULL THEN 'stale'
            WHEN stored = expected THEN 'match' ELSE 'differs' END AS status
FROM stored FULL JOIN expected USING (hash, field)
