-- An ingest stopped and restarted holds every distinct event once.
SELECT DISTINCT ON (event_id) * FROM status_events
