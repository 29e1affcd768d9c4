-- Each run's timeline as intervals of unchanged status (gaps and islands).
WITH ev AS (
  SELECT DISTINCT event_id, run_name, status, ts, seq FROM status_events
), marked AS (
  SELECT *, CASE WHEN lag(status) OVER w IS DISTINCT FROM status THEN 1 ELSE 0 END AS new_interval
  FROM ev WINDOW w AS (PARTITION BY run_name ORDER BY ts, seq, event_id)
), numbered AS (
  SELECT *, sum(new_interval) OVER (PARTITION BY run_name ORDER BY ts, seq, event_id
                                    ROWS UNBOUNDED PRECEDING) AS interval_no
  FROM marked
), intervals AS (
  SELECT run_name, interval_no, any_value(status) AS status, min(ts) AS from_ts,
         count(*) AS n_events
  FROM numbered GROUP BY ALL
)
SELECT run_name, interval_no, status, from_ts,
       lead(from_ts) OVER (PARTITION BY run_name ORDER BY interval_no) AS to_ts, n_events
FROM intervals
