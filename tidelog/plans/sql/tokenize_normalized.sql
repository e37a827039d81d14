-- Normalised words with their line and position.
SELECT seq, pos, word FROM @normalized_words t
