-- Runs with a Failed event followed later by a Completed event.
WITH ev AS (
  SELECT DISTINCT event_id, run_name, status, ts, seq FROM status_events
), ff AS (
  SELECT run_name, arg_min(ts, (ts, seq, event_id)) AS ts, arg_min(seq, (ts, seq, event_id)) AS seq,
         arg_min(event_id, (ts, seq, event_id)) AS event_id, count(*) AS n_failed_events
  FROM ev WHERE status = 'Failed' GROUP BY run_name
)
SELECT f.run_name, f.ts AS first_failed_ts, min(c.ts) AS completed_ts, f.n_failed_events
FROM ff f JOIN ev c ON c.run_name = f.run_name AND c.status = 'Completed'
 AND (c.ts, c.seq, c.event_id) > (f.ts, f.seq, f.event_id)
GROUP BY f.run_name, f.ts, f.n_failed_events
