-- Each accepted row rendered as a record line and as a tagged record line.
WITH t AS (SELECT 'Access(date=' || date || ', website=' || website || ', consume=' || consume || ')' AS r
           FROM @accepted_traffic x)
SELECT r AS value FROM t UNION ALL SELECT 'src2========' || r FROM t
