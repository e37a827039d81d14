-- Running consume per website after each accepted line, with the website's first date.
WITH t AS (SELECT * FROM @accepted_traffic x)
SELECT seq, website,
       FIRST_VALUE(date) OVER (PARTITION BY website ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS date,
       CAST(SUM(consume) OVER (PARTITION BY website ORDER BY arrived_at, seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS consume
FROM t
