-- The ingested events table: one row per distinct event.
SELECT DISTINCT ON (event_id) * FROM status_events
