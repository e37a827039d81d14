-- Typed app events accepted by ingestion.
SELECT * FROM @accepted_app_events e
