-- Every wave judged by polling with its configuration's timeout and delay; 'Invalid' without a valid one.
-- uses: validate_retrain_configs
WITH wc AS (
  SELECT w.wave_id, min(w.config_id) AS config_id, count(DISTINCT w.run_name) AS n_runs
  FROM wave_runs w GROUP BY w.wave_id
), cfg AS (
  SELECT wc.*, v.timeout_s, v.delay_s, coalesce(v.valid, false) AS valid
  FROM wc LEFT JOIN validate_retrain_configs v USING (config_id)
), members AS (
  SELECT w.wave_id, w.run_name, min(w.started_at) AS started_at, min(c.timeout_s) AS timeout_s,
         min(c.delay_s) AS delay_s
  FROM wave_runs w JOIN cfg c USING (wave_id) WHERE c.valid GROUP BY ALL
), waves AS (
  SELECT wave_id, min(started_at) AS started_at, count(*) AS n_runs, min(delay_s) AS delay_s
  FROM members GROUP BY ALL
), polls AS (
  SELECT wave_id, run_name, started_at, tick,
         started_at + to_microseconds(tick * delay_s * 1000000) AS t
  FROM (SELECT *, unnest(range(0, timeout_s // delay_s + 1)) AS tick FROM members)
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
         count(*) FILTER (WHERE d.done_tick <= s.tick OR s.status = 'Failed') AS n_ok,
         count(*) FILTER (WHERE d.done_tick <= s.tick) AS n_done
  FROM status_at s JOIN done d USING (wave_id, run_name) GROUP BY ALL
), settle AS (
  SELECT c.wave_id, min(c.tick) AS settled_tick
  FROM counts c JOIN waves w USING (wave_id) WHERE c.n_ok = w.n_runs GROUP BY ALL
), judged AS (
  SELECT w.wave_id,
         CASE WHEN s.settled_tick IS NULL THEN 'TimedOut'
              WHEN c.n_done = w.n_runs THEN 'Succeeded' ELSE 'Failed' END AS outcome,
         s.settled_tick,
         w.started_at + to_microseconds(s.settled_tick * w.delay_s * 1000000) AS settled_at,
         w.n_runs - c.n_done AS n_failed
  FROM waves w LEFT JOIN settle s USING (wave_id)
  LEFT JOIN counts c ON c.wave_id = s.wave_id AND c.tick = s.settled_tick
)
SELECT cfg.wave_id, cfg.config_id,
       cfg.timeout_s, cfg.delay_s, cfg.n_runs, coalesce(j.outcome, 'Invalid') AS outcome, j.settled_tick, j.settled_at, j.n_failed
FROM cfg LEFT JOIN judged j USING (wave_id)
