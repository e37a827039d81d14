-- Typed timed rows accepted by ingestion.
SELECT * FROM @accepted_timed t
