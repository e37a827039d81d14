-- Total consume per website with the date of its first line in arrival order.
SELECT website, arg_min(date, (arrived_at, seq)) AS date, CAST(SUM(consume) AS BIGINT) AS consume
FROM @accepted_traffic t GROUP BY website
