-- Keyed values accepted by measure ingestion.
SELECT * FROM @accepted_measures m
