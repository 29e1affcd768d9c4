-- Each group's rows at its newest run's version against the asset's newest version, and the new fits.
-- uses: latest_run_per_group
WITH tables AS (
  SELECT name AS asset, version, min(source_path) AS path, min(as_of) AS as_of FROM asset_versions WHERE kind = 'mltable'
  GROUP BY name, version HAVING count(DISTINCT source_path) = 1 AND count(DISTINCT as_of) = 1 AND count(as_of) = count(*)
), newest AS (
  SELECT name AS asset, max(version) AS version FROM asset_versions
  WHERE kind = 'mltable' AND regexp_full_match(version, '[0-9]{14}') GROUP BY name
), runs AS (
  SELECT DISTINCT ON (name) name, inputs['training_data'] AS ref FROM job_runs
), known AS (
  SELECT l.group_name, o.version AS old_version, n.version AS new_version,
         o.path AS old_path, o.as_of AS old_pin, n.path AS new_path, n.as_of AS new_pin
  FROM latest_run_per_group l JOIN runs r ON r.name = l.name
  JOIN tables o ON r.ref = 'azureml:' || o.asset || ':' || o.version
  JOIN newest w ON w.asset = o.asset JOIN tables n ON n.asset = w.asset AND n.version = w.version
), pins AS (
  SELECT old_path AS path, old_pin AS pin FROM known UNION SELECT new_path, new_pin FROM known
), live AS (
  SELECT * FROM (
    SELECT p.path, p.pin, f.*, row_number() OVER (PARTITION BY p.path, p.pin, f.entity_id
                                                  ORDER BY f.commit_ts DESC, f.commit_seq DESC) AS rn
    FROM pins p JOIN data_sources d ON d.container_name || '/' || d.container_path = p.path
    JOIN feature_log f ON f.source_id = d.source_id AND f.commit_ts <= p.pin)
  WHERE rn = 1 AND op <> 'delete'
), o AS (
  SELECT k.group_name, l.* FROM known k JOIN live l ON l.path = old_path AND l.pin = old_pin AND l.model_group = k.group_name
), n AS (
  SELECT k.group_name, l.* FROM known k JOIN live l ON l.path = new_path AND l.pin = new_pin AND l.model_group = k.group_name
), compared AS (
  SELECT coalesce(n.group_name, o.group_name) AS group_name,
         count(*) FILTER (o.entity_id IS NULL) AS n_added, count(*) FILTER (n.entity_id IS NULL) AS n_removed,
         count(*) FILTER (o.entity_id IS NOT NULL AND n.entity_id IS NOT NULL AND (
           o.f_temp IS DISTINCT FROM n.f_temp OR o.f_load IS DISTINCT FROM n.f_load OR o.f_speed IS DISTINCT FROM n.f_speed
           OR o.f_vib IS DISTINCT FROM n.f_vib OR o.label IS DISTINCT FROM n.label)) AS n_changed
  FROM o FULL JOIN n ON o.group_name = n.group_name AND o.entity_id = n.entity_id GROUP BY 1
), stats AS (
  SELECT group_name, count(*) AS n_rows, regr_slope(label, f_load) AS slope, regr_intercept(label, f_load) AS intercept,
         count(*) >= 2 AND min(f_load) <> max(f_load) AS ok
  FROM n WHERE label IS NOT NULL AND NOT isnan(label) AND f_load IS NOT NULL AND NOT isnan(f_load) GROUP BY group_name
), judged AS (
  SELECT l.group_name, l.name AS base_name, k.old_version, k.new_version,
         CASE WHEN k.new_version IS NOT NULL THEN coalesce(c.n_added, 0) END AS n_added,
         CASE WHEN k.new_version IS NOT NULL THEN coalesce(c.n_removed, 0) END AS n_removed,
         CASE WHEN k.new_version IS NOT NULL THEN coalesce(c.n_changed, 0) END AS n_changed
  FROM latest_run_per_group l LEFT JOIN known k ON k.group_name = l.group_name
  LEFT JOIN compared c ON c.group_name = l.group_name
), decided AS (
  SELECT *, CASE WHEN new_version IS NULL THEN 'unknown' WHEN n_added + n_removed + n_changed = 0 THEN 'current'
                 ELSE 'retrain' END AS decision
  FROM judged
)
SELECT d.*, CASE WHEN decision = 'retrain' THEN coalesce(s.n_rows, 0) END AS n_rows,
       CASE WHEN decision = 'retrain' AND ok THEN slope END AS slope,
       CASE WHEN decision = 'retrain' AND ok THEN intercept END AS intercept,
       CASE WHEN decision = 'retrain' THEN CASE WHEN ok THEN 'Completed' ELSE 'Failed' END END AS status
FROM decided d LEFT JOIN stats s ON s.group_name = d.group_name
