-- Accepted traffic rows with consume strictly above 4000.
SELECT seq, website, consume FROM @accepted_traffic t WHERE consume > 4000
