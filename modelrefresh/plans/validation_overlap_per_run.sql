-- Per run, its training rows at their pin, its validation rows at its start, and the changes that are in both.
WITH tables AS (
  SELECT name AS asset, version, min(source_path) AS path, min(as_of) AS as_of FROM asset_versions WHERE kind = 'mltable'
  GROUP BY name, version HAVING count(DISTINCT source_path) = 1 AND count(DISTINCT as_of) = 1 AND count(as_of) = count(*)
), folders AS (
  SELECT name AS asset, version, min(source_path) AS path FROM asset_versions WHERE kind = 'uri_folder'
  GROUP BY name, version HAVING count(DISTINCT source_path) = 1
), runs AS (
  SELECT DISTINCT ON (name) name, split_part(display_name, '_', 1) AS group_name, created_at,
         inputs['training_data'] AS trained, inputs['validation_data'] AS validated
  FROM job_runs WHERE regexp_full_match(display_name, '[a-z,0-9]{2,}_[0-9]{14}_.*')
), known AS (
  SELECT r.name, r.group_name, r.created_at, t.as_of, t.path AS trained_path, f.path AS validated_path
  FROM runs r JOIN tables t ON r.trained = 'azureml:' || t.asset || ':' || t.version
  JOIN folders f ON r.validated = 'azureml:' || f.asset || ':' || f.version
), states AS (
  SELECT path, model_group, op, commit_ts AS since,
         coalesce(lead(commit_ts) OVER (PARTITION BY path, entity_id ORDER BY commit_ts, commit_seq), 'infinity') AS until
  FROM (SELECT DISTINCT ON (f.commit_seq) d.container_name || '/' || d.container_path AS path, f.*
        FROM feature_log f JOIN data_sources d USING (source_id))
), joined AS (
  SELECT k.name, s.path = trained_path AND since <= as_of AND until > as_of AS in_training,
         s.path = validated_path AND since <= created_at AND until > created_at AS in_validation
  FROM known k JOIN states s ON s.model_group = k.group_name WHERE s.op <> 'delete'
), counts AS (
  SELECT name, count(*) FILTER (in_training) AS n_training, count(*) FILTER (in_validation) AS n_validation,
         count(*) FILTER (in_training AND in_validation) AS n_overlap
  FROM joined GROUP BY name
)
SELECT r.name, r.group_name, CASE WHEN k.name IS NOT NULL THEN coalesce(n_training, 0) END AS n_training,
       CASE WHEN k.name IS NOT NULL THEN coalesce(n_validation, 0) END AS n_validation,
       CASE WHEN k.name IS NOT NULL THEN coalesce(n_overlap, 0) END AS n_overlap
FROM runs r LEFT JOIN known k ON k.name = r.name LEFT JOIN counts c ON c.name = r.name
