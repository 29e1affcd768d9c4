-- The greatest gap between the distributions of each variable at a group's old and new version.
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
), pins AS (
  SELECT old_path AS path, old_pin AS pin FROM known UNION SELECT new_path, new_pin FROM known
), live AS (
  SELECT * FROM (
    SELECT p.path, p.pin, f.*, row_number() OVER (PARTITION BY p.path, p.pin, f.entity_id
                                                  ORDER BY f.commit_ts DESC, f.commit_seq DESC) AS rn
    FROM pins p JOIN data_sources d ON d.container_name || '/' || d.container_path = p.path
    JOIN feature_log f ON f.source_id = d.source_id AND f.commit_ts <= p.pin)
  WHERE rn = 1 AND op <> 'delete'
), sides AS (
  SELECT k.group_name, false AS is_new, l.* FROM known k JOIN live l ON l.path = old_path AND l.pin = old_pin AND l.model_group = k.group_name
  UNION ALL
  SELECT k.group_name, true, l.* FROM known k JOIN live l ON l.path = new_path AND l.pin = new_pin AND l.model_group = k.group_name
), v AS (
  SELECT group_name, is_new, unnest(['f_temp', 'f_load', 'f_speed', 'f_vib', 'label']) AS variable,
         unnest([f_temp, f_load, f_speed, f_vib, label]) AS x
  FROM sides
), sizes AS (
  SELECT group_name, variable, count(*) FILTER (NOT is_new AND x IS NOT NULL AND NOT isnan(x)) AS n_old,
         count(*) FILTER (is_new AND x IS NOT NULL AND NOT isnan(x)) AS n_new,
         count(*) FILTER (NOT is_new AND (x IS NULL OR isnan(x))) AS missing_old,
         count(*) FILTER (is_new AND (x IS NULL OR isnan(x))) AS missing_new
  FROM v GROUP BY ALL
), steps AS (
  SELECT group_name, variable, x, count(*) FILTER (NOT is_new) AS o, count(*) FILTER (is_new) AS n
  FROM v WHERE x IS NOT NULL AND NOT isnan(x) GROUP BY ALL
), sums AS (
  SELECT group_name, variable, sum(o) OVER w AS o, sum(n) OVER w AS n FROM steps
  WINDOW w AS (PARTITION BY group_name, variable ORDER BY x)
), gaps AS (
  SELECT s.group_name, s.variable, max(abs(o / n_old - n / n_new)) AS distance
  FROM sums s JOIN sizes z USING (group_name, variable) WHERE n_old > 0 AND n_new > 0 GROUP BY ALL
)
SELECT k.group_name, c.variable, k.old_version, k.new_version, coalesce(n_old, 0) AS n_old, coalesce(n_new, 0) AS n_new,
       coalesce(missing_old, 0) AS missing_old, coalesce(missing_new, 0) AS missing_new, distance
FROM known k CROSS JOIN (SELECT unnest(['f_temp', 'f_load', 'f_speed', 'f_vib', 'label']) AS variable) c
LEFT JOIN sizes z ON z.group_name = k.group_name AND z.variable = c.variable
LEFT JOIN gaps g ON g.group_name = k.group_name AND g.variable = c.variable
