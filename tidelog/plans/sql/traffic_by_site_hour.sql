-- Hourly lines and consume per website from the yyyyMMddHHmm minute stamp.
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(CAST(date AS VARCHAR), '[0-9]{12}')
                 THEN try_strptime(CAST(date AS VARCHAR), '%Y%m%d%H%M') END AS minute
  FROM @accepted_traffic x)
SELECT date_trunc('hour', minute) AS hour_start, website, COUNT(*) AS lines, CAST(SUM(consume) AS BIGINT) AS consume
FROM t WHERE minute IS NOT NULL GROUP BY ALL
