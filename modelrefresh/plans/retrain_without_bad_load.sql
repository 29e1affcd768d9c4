-- Groups whose rows at their run's version hold changes of the bad load, fitted on the newest version without it.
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
  SELECT l.group_name, l.name AS base_name, o.version AS old_version, n.version AS new_version,
         o.path AS old_path, o.as_of AS old_pin, n.path AS new_path, n.as_of AS new_pin
  FROM latest_run_per_group l JOIN runs r ON r.name = l.name
  JOIN tables o ON r.ref = 'azureml:' || o.asset || ':' || o.version
  JOIN newest w ON w.asset = o.asset JOIN tables n ON n.asset = w.asset AND n.version = w.version
), clean AS (
  SELECT * FROM feature_log WHERE NOT (commit_ts >= TIMESTAMPTZ '2026-05-04 00:00:00+00' AND commit_ts < TIMESTAMPTZ '2026-05-11 00:00:00+00')
), pins AS (
  SELECT old_path AS path, old_pin AS pin FROM known UNION SELECT new_path, new_pin FROM known
), logs AS (
  SELECT false AS is_clean, * FROM feature_log UNION ALL SELECT true, * FROM clean
), live AS (
  SELECT * FROM (
    SELECT p.path, p.pin, f.*, row_number() OVER (PARTITION BY f.is_clean, p.path, p.pin, f.entity_id
                                                  ORDER BY f.commit_ts DESC, f.commit_seq DESC) AS rn
    FROM pins p JOIN data_sources d ON d.container_name || '/' || d.container_path = p.path
    JOIN logs f ON f.source_id = d.source_id AND f.commit_ts <= p.pin)
  WHERE rn = 1 AND op <> 'delete'
), o AS (
  SELECT k.group_name, l.* FROM known k JOIN live l ON NOT is_clean AND l.path = old_path AND l.pin = old_pin AND l.model_group = k.group_name
), c AS (
  SELECT k.group_name, l.* FROM known k JOIN live l ON is_clean AND l.path = old_path AND l.pin = old_pin AND l.model_group = k.group_name
), affected AS (
  SELECT coalesce(c.group_name, o.group_name) AS group_name,
         count(*) FILTER (o.entity_id IS NULL OR c.entity_id IS NULL OR o.f_temp IS DISTINCT FROM c.f_temp
           OR o.f_load IS DISTINCT FROM c.f_load OR o.f_speed IS DISTINCT FROM c.f_speed
           OR o.f_vib IS DISTINCT FROM c.f_vib OR o.label IS DISTINCT FROM c.label) AS n_affected
  FROM o FULL JOIN c ON o.group_name = c.group_name AND o.entity_id = c.entity_id GROUP BY 1
), stats AS (
  SELECT k.group_name, count(*) AS n_rows, regr_slope(label, f_load) AS slope, regr_intercept(label, f_load) AS intercept,
         count(*) >= 2 AND min(f_load) <> max(f_load) AS ok
  FROM known k JOIN live l ON is_clean AND l.path = new_path AND l.pin = new_pin AND l.model_group = k.group_name
  WHERE label IS NOT NULL AND NOT isnan(label) AND f_load IS NOT NULL AND NOT isnan(f_load) GROUP BY k.group_name
)
SELECT k.group_name, k.base_name, k.old_version, k.new_version, a.n_affected, coalesce(s.n_rows, 0) AS n_rows,
       CASE WHEN ok THEN slope END AS slope, CASE WHEN ok THEN intercept END AS intercept,
       CASE WHEN ok THEN 'Completed' ELSE 'Failed' END AS status
FROM known k JOIN affected a USING (group_name) LEFT JOIN stats s USING (group_name) WHERE a.n_affected > 0
