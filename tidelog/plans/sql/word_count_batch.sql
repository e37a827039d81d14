-- Counts of normalised words, the empty word included.
SELECT word, COUNT(*) AS n FROM @normalized_words t GROUP BY word
