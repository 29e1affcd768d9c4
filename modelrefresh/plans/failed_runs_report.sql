-- Runs failed at the settling poll of a failed wave, with the detail of the event giving that status.
-- uses: wave_outcomes
WITH members AS (
  SELECT wave_id, run_name, min(started_at) AS started_at FROM wave_runs GROUP BY ALL
), polls AS (
  SELECT m.wave_id, m.run_name, m.started_at, k.range AS tick,
         m.started_at + to_microseconds(k.range * 10 * 1000000) AS t
  FROM members m CROSS JOIN range(0, 2700 // 10 + 1) k
), seen AS (
  SELECT p.wave_id, p.run_name, p.tick, p.t, e.status, e.detail,
         row_number() OVER (PARTITION BY p.wave_id, p.run_name, p.tick
                            ORDER BY e.ts DESC, e.seq DESC, e.event_id DESC) AS rn
  FROM polls p LEFT JOIN status_events e ON e.run_name = p.run_name AND e.ts <= p.t
), status_at AS (
  SELECT wave_id, run_name, tick, t, coalesce(status, 'NotStarted') AS status, detail
  FROM seen WHERE rn = 1
), done AS (
  SELECT wave_id, run_name, min(tick) FILTER (WHERE status = 'Completed') AS done_tick
  FROM status_at GROUP BY ALL
), decided AS (
  SELECT wave_id, outcome, settled_at, coalesce(settled_tick, 2700 // 10) AS tick FROM wave_outcomes
)
SELECT s.wave_id, s.run_name, x.settled_at, s.detail
FROM status_at s JOIN decided x ON x.wave_id = s.wave_id AND x.tick = s.tick
JOIN done d ON d.wave_id = s.wave_id AND d.run_name = s.run_name
WHERE x.outcome = 'Failed' AND s.status = 'Failed' AND NOT coalesce(d.done_tick <= s.tick, false)
