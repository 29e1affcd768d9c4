-- Wave runs not completed at 2026-04-01 12:00 UTC, with their status then.
WITH members AS (
  SELECT DISTINCT wave_id, run_name FROM wave_runs
  WHERE started_at <= TIMESTAMPTZ '2026-04-01 12:00:00+00'
), last AS (
  SELECT run_name, status,
         row_number() OVER (PARTITION BY run_name ORDER BY ts DESC, seq DESC, event_id DESC) AS rn
  FROM status_events WHERE ts <= TIMESTAMPTZ '2026-04-01 12:00:00+00'
)
SELECT m.wave_id, m.run_name, coalesce(l.status, 'NotStarted') AS status
FROM members m LEFT JOIN last l ON l.run_name = m.run_name AND l.rn = 1
WHERE coalesce(l.status, 'NotStarted') <> 'Completed'
