-- Raw tokens with their line and position.
SELECT seq, pos, token FROM @raw_tokens t
