-- Accepted rows with the partition named by the website rule.
SELECT seq, website,
       CASE website WHEN 'kettle-market.example' THEN 0 WHEN 'a.example' THEN 1 ELSE 2 END AS part
FROM @accepted_traffic t
