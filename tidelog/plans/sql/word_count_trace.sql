-- Running count of each non-empty word at every occurrence, in arrival order.
SELECT seq, pos, word,
       COUNT(*) OVER (PARTITION BY word ORDER BY arrived_at, seq, pos ROWS UNBOUNDED PRECEDING) AS n
FROM @normalized_words t WHERE word <> ''
