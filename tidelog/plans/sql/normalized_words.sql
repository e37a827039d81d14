-- Normalised words: tokens lower-cased, then code points up to U+0020 trimmed at both ends.
SELECT seq, arrived_at, pos,
       regexp_replace(regexp_replace(lower(token), '^[\x00-\x20]+', ''), '[\x00-\x20]+$', '') AS word
FROM @raw_tokens t
