-- Failed status events by error class (detail text before the first ':').
WITH f AS (
  SELECT DISTINCT ON (event_id) * FROM status_events WHERE status = 'Failed'
)
SELECT CASE WHEN detail IS NULL THEN 'unknown' ELSE split_part(detail, ':', 1) END AS error_class,
       count(*) AS n_events, count(DISTINCT run_name) AS n_runs, min(ts) AS first_ts,
       max(ts) AS last_ts
FROM f GROUP BY ALL
