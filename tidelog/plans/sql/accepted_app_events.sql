-- Accepted app events, one per seq: lines that are one JSON object, fields typed.
WITH lines AS (SELECT DISTINCT ON (seq) seq, arrived_at, source, line FROM app_log)
SELECT seq, arrived_at,
       line->>'$.device' AS device, line->>'$.deviceType' AS deviceType, line->>'$.os' AS os,
       line->>'$.event' AS event, line->>'$.net' AS net, line->>'$.channel' AS channel,
       line->>'$.uid' AS uid,
       CASE WHEN regexp_full_match(line->>'$.nu', '[+-]?[0-9]+') THEN TRY_CAST(line->>'$.nu' AS INTEGER) END AS nu,
       CASE WHEN regexp_full_match(line->>'$.nu2', '[+-]?[0-9]+') THEN TRY_CAST(line->>'$.nu2' AS INTEGER) END AS nu2,
       line->>'$.ip' AS ip,
       CASE WHEN regexp_full_match(line->>'$.time', '[+-]?[0-9]+') THEN TRY_CAST(line->>'$.time' AS BIGINT) END AS time,
       line->>'$.version' AS version, line->>'$.province' AS province, line->>'$.city' AS city,
       CASE WHEN json_type(line, '$.product') = 'OBJECT'
            THEN {'category': line->>'$.product.category', 'name': line->>'$.product.name'} END AS product
FROM lines
WHERE json_valid(line) AND json_type(line) = 'OBJECT'
