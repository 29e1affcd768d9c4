-- Per group and completion time: runs still observed, runs completing, and the share unfinished (product limit).
WITH runs AS (
  SELECT DISTINCT name, split_part(display_name, '_', 1) AS group_name FROM job_runs
  WHERE regexp_full_match(display_name, '[a-z,0-9]{2,}_[0-9]{14}_.*')
), times AS (
  SELECT run_name AS name, min(ts) AS first, max(ts) AS last, min(ts) FILTER (status = 'Completed') AS done
  FROM status_events GROUP BY run_name
), took AS (
  SELECT r.group_name, t.done IS NOT NULL AS completed,
         (date_diff('microsecond', t.first, coalesce(t.done, t.last)) + 999999) // 1000000 AS time_s
  FROM runs r JOIN times t USING (name)
), steps AS (
  SELECT a.group_name, a.time_s, count(*) FILTER (completed) AS n_completed,
         (SELECT count(*) FROM took b WHERE b.group_name = a.group_name AND b.time_s >= a.time_s) AS n_at_risk
  FROM took a GROUP BY a.group_name, a.time_s HAVING count(*) FILTER (completed) > 0
)
SELECT group_name, time_s, n_at_risk, n_completed,
       product(1 - n_completed / n_at_risk) OVER (PARTITION BY group_name ORDER BY time_s) AS unfinished
FROM steps
