-- Raw tokens other than exactly 'spark'.
SELECT seq, pos, token FROM @raw_tokens t WHERE token <> 'spark'
