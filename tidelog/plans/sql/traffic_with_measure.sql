-- Accepted traffic rows with the latest measure that arrived before them.
WITH m AS (
  SELECT arrived_at, max(seq) AS seq, arg_max(struct_pack(k := k, v := v), seq) AS row
  FROM @accepted_measures x GROUP BY arrived_at)
SELECT t.seq, t.website, t.consume, m.seq AS measure_seq, m.arrived_at AS measured_at, m.row.k AS k, m.row.v AS v
FROM @accepted_traffic t ASOF LEFT JOIN m ON t.arrived_at > m.arrived_at
