-- Every wave judged by polling every run at every poll (timeout 2700 s, delay 10 s).
WITH members AS (
  SELECT wave_id, run_name, min(started_at) AS started_at FROM wave_runs GROUP BY ALL
), waves AS (
  SELECT wave_id, min(started_at) AS started_at, count(*) AS n_runs FROM members GROUP BY ALL
), polls AS (
  SELECT m.wave_id, m.run_name, k.range AS tick,
         m.started_at + to_microseconds(k.range * 10 * 1000000) AS t
  FROM members m CROSS JOIN range(0, 2700 // 10 + 1) k
), seen AS (
  SELECT p.wave_id, p.run_name, p.tick, e.status,
         row_number() OVER (PARTITION BY p.wave_id, p.run_name, p.tick
                            ORDER BY e.ts DESC, e.seq DESC, e.event_id DESC) AS rn
  FROM polls p LEFT JOIN status_events e ON e.run_name = p.run_name AND e.ts <= p.t
), status_at AS (
  SELECT wave_id, run_name, tick, coalesce(status, 'NotStarted') AS status FROM seen WHERE rn = 1
), done AS (
  SELECT wave_id, run_name, min(tick) FILTER (WHERE status = 'Completed') AS done_tick
  FROM status_at GROUP BY ALL
), counts AS (
  SELECT s.wave_id, s.tick,
         count(*) FILTER (WHERE d.done_tick <= s.tick OR s.status IN ('Failed')) AS n_ok,
         count(*) FILTER (WHERE d.done_tick <= s.tick) AS n_done
  FROM status_at s JOIN done d USING (wave_id, run_name) GROUP BY ALL
), settle AS (
  SELECT c.wave_id, min(c.tick) AS settled_tick
  FROM counts c JOIN waves w USING (wave_id) WHERE c.n_ok = w.n_runs GROUP BY ALL
)
SELECT w.wave_id, w.started_at, w.n_runs,
       CASE WHEN s.settled_tick IS NULL THEN 'TimedOut'
            WHEN c.n_done = w.n_runs THEN 'Succeeded' ELSE 'Failed' END AS outcome,
       s.settled_tick,
       w.started_at + to_microseconds(s.settled_tick * 10 * 1000000) AS settled_at,
       w.n_runs - c.n_done AS n_failed
FROM waves w LEFT JOIN settle s USING (wave_id)
LEFT JOIN counts c ON c.wave_id = s.wave_id AND c.tick = s.settled_tick
