-- Typed traffic rows accepted by ingestion.
SELECT * FROM @accepted_traffic t
