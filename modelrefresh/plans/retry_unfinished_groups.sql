-- Groups whose last wave run never completed, fitted on the version that run was given.
WITH last AS (
  SELECT DISTINCT ON (group_name) group_name, wave_id, run_name
  FROM wave_runs ORDER BY group_name, started_at DESC, wave_id, run_name
), reached AS (
  SELECT run_name, arg_max(status, (ts, seq)) AS last_status, bool_or(status = 'Completed') AS completed
  FROM status_events GROUP BY run_name
), tables AS (
  SELECT name AS asset, version, min(source_path) AS path, min(as_of) AS as_of FROM asset_versions WHERE kind = 'mltable'
  GROUP BY name, version HAVING count(DISTINCT source_path) = 1 AND count(DISTINCT as_of) = 1 AND count(as_of) = count(*)
), runs AS (
  SELECT DISTINCT ON (name) name, inputs['training_data'] AS ref FROM job_runs
), todo AS (
  SELECT l.*, coalesce(r.last_status, 'NotStarted') AS last_status, t.path, t.as_of
  FROM last l LEFT JOIN reached r ON r.run_name = l.run_name LEFT JOIN runs j ON j.name = l.run_name
  LEFT JOIN tables t ON j.ref = 'azureml:' || t.asset || ':' || t.version
  WHERE NOT coalesce(r.completed, false)
), live AS (
  SELECT t.group_name AS asked_by, f.*, row_number() OVER (PARTITION BY t.group_name, f.entity_id
                                                        ORDER BY f.commit_ts DESC, f.commit_seq DESC) AS rn
  FROM todo t JOIN data_sources d ON d.container_name || '/' || d.container_path = t.path
  JOIN feature_log f ON f.source_id = d.source_id AND f.commit_ts <= t.as_of
), stats AS (
  SELECT asked_by, count(*) AS n_rows, regr_slope(label, f_load) AS slope, regr_intercept(label, f_load) AS intercept,
         count(*) >= 2 AND min(f_load) <> max(f_load) AS ok
  FROM live WHERE rn = 1 AND op <> 'delete' AND model_group = asked_by
    AND label IS NOT NULL AND NOT isnan(label) AND f_load IS NOT NULL AND NOT isnan(f_load)
  GROUP BY asked_by
)
SELECT group_name, wave_id, run_name, last_status, coalesce(n_rows, 0) AS n_rows, CASE WHEN ok THEN slope END AS slope,
       CASE WHEN ok THEN intercept END AS intercept, CASE WHEN ok THEN 'Completed' ELSE 'Failed' END AS status
FROM todo LEFT JOIN stats ON asked_by = group_name
