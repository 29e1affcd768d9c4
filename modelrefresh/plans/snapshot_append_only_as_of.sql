-- Status events received by 2026-04-01 00:00 UTC, as stored.
SELECT * FROM status_events WHERE received_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00'
