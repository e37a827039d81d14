-- Counts of non-empty normalised words.
SELECT word, COUNT(*) AS n FROM @normalized_words t WHERE word <> '' GROUP BY word
