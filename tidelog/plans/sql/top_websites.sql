-- The ten websites with the largest total consume, ties by website.
WITH t AS (SELECT website, CAST(SUM(consume) AS BIGINT) AS consume FROM @accepted_traffic x GROUP BY website)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY consume DESC, website) AS INTEGER) AS rank, website, consume
FROM t ORDER BY consume DESC, website LIMIT 10
