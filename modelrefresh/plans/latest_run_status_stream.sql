-- Each run's current status: its event with the greatest (ts, seq), and its distinct events.
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM status_events),
r AS (
  SELECT run_name, status, ts,
         row_number() OVER (PARTITION BY run_name ORDER BY ts DESC, seq DESC, event_id DESC) AS rn,
         count(*) OVER (PARTITION BY run_name) AS n_events
  FROM ev
)
SELECT run_name, status, ts, n_events FROM r WHERE rn = 1
