-- Events received more than an hour after they took effect, and whether a wave of the run was waiting then.
WITH late AS (
  SELECT DISTINCT event_id, run_name, status, ts, received_at FROM status_events
  WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000
)
SELECT l.event_id, l.run_name, l.status, l.ts, l.received_at,
       (epoch_us(l.received_at) - epoch_us(l.ts)) / 1e6 AS delay_s,
       EXISTS (SELECT 1 FROM wave_runs w WHERE w.run_name = l.run_name AND w.started_at <= l.ts
               AND l.ts <= w.started_at + INTERVAL 2700 SECOND) AS in_wave_wait
FROM late l
