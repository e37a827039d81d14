-- Counts of raw tokens by exact text.
SELECT token, COUNT(*) AS n FROM @raw_tokens t GROUP BY token
