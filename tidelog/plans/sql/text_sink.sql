-- Word counts rendered as tuple text lines.
SELECT '(' || word || ',' || COUNT(*) || ')' AS line FROM @normalized_words t GROUP BY word
