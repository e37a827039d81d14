-- The twenty most frequent non-empty normalised words, ties by word.
WITH c AS (SELECT word, COUNT(*) AS n FROM @normalized_words t WHERE word <> '' GROUP BY word)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM c
ORDER BY n DESC, word LIMIT 20
