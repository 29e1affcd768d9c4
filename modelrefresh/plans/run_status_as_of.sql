-- Status of every listed run at 2026-04-01 12:00 UTC and since when it holds.
WITH runs AS (
  SELECT DISTINCT name FROM job_runs WHERE created_at <= TIMESTAMPTZ '2026-04-01 12:00:00+00'
), last AS (
  SELECT run_name, status, ts,
         row_number() OVER (PARTITION BY run_name ORDER BY ts DESC, seq DESC, event_id DESC) AS rn
  FROM status_events WHERE ts <= TIMESTAMPTZ '2026-04-01 12:00:00+00'
)
SELECT r.name, coalesce(l.status, 'NotStarted') AS status, l.ts AS since
FROM runs r LEFT JOIN last l ON l.run_name = r.name AND l.rn = 1
