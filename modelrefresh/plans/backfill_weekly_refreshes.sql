-- Every Monday's version, and each configuration's groups retrained on it.
-- uses: validate_retrain_configs, validate_sources
WITH weeks AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-01-12 08:00:00+00', TIMESTAMPTZ '2026-07-06 08:00:00+00', INTERVAL 7 DAY)) AS monday
), tables AS (
  SELECT v.mltable_name AS name, min(d.container_name || '/' || d.container_path) AS path
  FROM data_sources d JOIN validate_sources v USING (source_id) WHERE v.valid GROUP BY ALL
), names AS (
  SELECT name FROM tables UNION ALL SELECT regexp_replace(name, '-mltable$', '-uri') FROM tables
), c AS (
  SELECT r.config_id, r.data_assets,
         CASE WHEN r.model_name_prefix IS NULL THEN '[a-z,0-9]{2,}' ELSE '(' || replace(r.model_name_prefix, ',', '|') || ')' END
           || '_[0-9]{14}_.*' AS pattern,
         (SELECT regexp_replace(e.b.value, '^azureml:', '') FROM (SELECT unnest(r.data_assets) AS b) e
          WHERE e.b.name = 'training_data') AS train
  FROM retrain_configs r JOIN validate_retrain_configs v USING (config_id) WHERE v.valid
), entries AS (
  SELECT config_id, unnest(data_assets) AS b FROM c
), rejected AS (
  SELECT DISTINCT config_id FROM entries WHERE regexp_replace(b.value, '^azureml:', '') NOT IN (SELECT name FROM names)
), runs AS (SELECT DISTINCT ON (name) * FROM job_runs
), scoped AS (
  SELECT c.config_id, c.train, runs.created_at, split_part(display_name, '_', 1) AS group_name, split_part(display_name, '_', 2) AS stamp
  FROM c JOIN runs ON regexp_full_match(runs.display_name, c.pattern)
   AND coalesce(list_bool_and(list_transform(c.data_assets, lambda b: coalesce(starts_with(runs.inputs[b.name], b.value), false))), true)
  WHERE c.train IS NOT NULL AND c.config_id NOT IN (SELECT config_id FROM rejected)
), plan AS (
  SELECT s.config_id, s.train, s.group_name, w.monday, max(s.stamp) AS listed,
         CASE WHEN min(s.created_at) <= w.monday - INTERVAL 7 DAY AND w.monday > TIMESTAMPTZ '2026-01-12 08:00:00+00'
              THEN strftime(w.monday - INTERVAL 7 DAY, '%Y%m%d%H%M%S') END AS own
  FROM scoped s JOIN weeks w ON s.created_at <= w.monday GROUP BY s.config_id, s.train, s.group_name, w.monday
), pins AS (
  SELECT t.name, t.path, w.monday FROM tables t CROSS JOIN weeks w WHERE t.name IN (SELECT train FROM scoped)
), live AS (
  SELECT p.name, p.monday, f.*, row_number() OVER (PARTITION BY p.name, p.monday, f.entity_id ORDER BY f.commit_ts DESC, f.commit_seq DESC) AS rn
  FROM pins p JOIN data_sources d ON d.container_name || '/' || d.container_path = p.path
  JOIN feature_log f ON f.source_id = d.source_id AND f.commit_ts <= p.monday
), stats AS (
  SELECT name, monday, model_group, count(*) AS n_rows, regr_slope(label, f_load) AS slope, regr_intercept(label, f_load) AS intercept,
         count(*) >= 2 AND min(f_load) <> max(f_load) AS ok
  FROM live WHERE rn = 1 AND op <> 'delete' AND label IS NOT NULL AND NOT isnan(label) AND f_load IS NOT NULL AND NOT isnan(f_load)
  GROUP BY ALL
)
SELECT p.config_id, strftime(p.monday, '%Y%m%d%H%M%S') AS version, p.group_name,
       CASE WHEN own >= listed THEN own ELSE listed END AS training_timestamp, coalesce(own >= listed, false) AS from_new_run,
       coalesce(s.n_rows, 0) AS n_rows, CASE WHEN ok THEN slope END AS slope, CASE WHEN ok THEN intercept END AS intercept,
       CASE WHEN ok THEN 'Completed' ELSE 'Failed' END AS status
FROM plan p LEFT JOIN stats s ON s.name = p.train AND s.monday = p.monday AND s.model_group = p.group_name
