-- Volume, total, peak and leading key of every 5-second processing-time window.
WITH m AS (SELECT *, time_bucket(INTERVAL 5 SECOND, arrived_at, TIMESTAMP '1970-01-01') AS w FROM @accepted_measures x),
s AS (SELECT w, k, CAST(SUM(v) AS BIGINT) AS s FROM m WHERE k IS NOT NULL GROUP BY w, k),
lead AS (SELECT * FROM s QUALIFY ROW_NUMBER() OVER (PARTITION BY w ORDER BY s DESC, k) = 1)
SELECT m.w AS window_start, m.w + INTERVAL 5 SECOND AS window_end, COUNT(*) AS rows, CAST(SUM(v) AS BIGINT) AS total,
       MAX(v) AS max_v, ANY_VALUE(lead.k) AS top_k, ANY_VALUE(lead.s) AS top_sum
FROM m LEFT JOIN lead ON m.w = lead.w GROUP BY m.w
