-- Every valid configuration with a training asset: newest common version, plan, snapshot at its pin, fits.
-- uses: validate_retrain_configs
WITH c AS (
  SELECT r.config_id, r.data_assets,
         CASE WHEN r.model_name_prefix IS NULL THEN '[a-z,0-9]{2,}'
              ELSE '(' || replace(r.model_name_prefix, ',', '|') || ')' END
           || '_[0-9]{14}_.*' AS pattern
  FROM retrain_configs r JOIN validate_retrain_configs v USING (config_id)
  WHERE v.valid AND len(list_filter(r.data_assets, lambda b: b.name = 'training_data')) > 0
), entries AS (
  SELECT config_id, unnest(data_assets) AS b FROM c
), watched AS (
  SELECT DISTINCT config_id,
         CASE WHEN starts_with(b.value, 'azureml:') THEN substr(b.value, 9) ELSE b.value END AS name
  FROM entries
), train AS (
  SELECT DISTINCT config_id,
         CASE WHEN starts_with(b.value, 'azureml:') THEN substr(b.value, 9) ELSE b.value END AS train
  FROM entries WHERE b.name = 'training_data'
), n_watched AS (SELECT config_id, count(*) AS n FROM watched GROUP BY ALL
), common AS (
  SELECT w.config_id, a.version
  FROM watched w
  JOIN (SELECT DISTINCT name, version FROM asset_versions
        WHERE regexp_full_match(version, '[0-9]{14}')) a USING (name)
  JOIN n_watched n USING (config_id)
  GROUP BY w.config_id, a.version, n.n HAVING count(DISTINCT w.name) = n.n
), v AS (SELECT config_id, max(version) AS version FROM common GROUP BY ALL
), pins AS (
  SELECT v.config_id, v.version, a.source_path, a.as_of
  FROM v JOIN train t USING (config_id)
  JOIN (SELECT DISTINCT name, version, source_path, as_of FROM asset_versions
        WHERE kind = 'mltable') a ON a.name = t.train AND a.version = v.version
), runs AS (SELECT DISTINCT ON (name) * FROM job_runs
), scoped AS (
  SELECT c.config_id, runs.*, split_part(display_name, '_', 1) AS group_name,
         split_part(display_name, '_', 2) AS stamp
  FROM c JOIN runs ON regexp_full_match(runs.display_name, c.pattern)
   AND coalesce(list_bool_and(list_transform(c.data_assets, lambda b:
         coalesce(starts_with(runs.inputs[b.name], b.value), false))), true)
), templates AS (
  SELECT s.config_id, s.group_name, v.version,
         row_number() OVER (PARTITION BY s.config_id, s.group_name
                            ORDER BY s.stamp DESC, s.list_pos, s.name) AS rn
  FROM scoped s JOIN v USING (config_id)
), plan AS (
  SELECT t.config_id, t.group_name, p.source_path, p.as_of,
         'retrain_' || substr(sha256(concat_ws(chr(31), t.group_name, t.version,
                                               '2026-07-06T08:00:00+00:00',
                                               CAST(t.config_id AS VARCHAR))), 1, 24) AS name
  FROM templates t JOIN pins p USING (config_id) WHERE t.rn = 1
), snap AS (
  SELECT p.source_path, p.as_of, f.entity_id, f.op, f.model_group, f.f_load, f.label,
         row_number() OVER (PARTITION BY p.source_path, p.as_of, f.entity_id
                            ORDER BY f.commit_ts DESC, f.commit_seq DESC) AS rn
  FROM (SELECT DISTINCT source_path, as_of FROM pins) p
  JOIN data_sources d ON d.container_name || '/' || d.container_path = p.source_path
  JOIN feature_log f ON f.source_id = d.source_id AND f.commit_ts <= p.as_of
), stats AS (
  SELECT source_path, as_of, model_group, count(*) AS n_rows,
         regr_slope(label, f_load) AS slope, regr_intercept(label, f_load) AS intercept,
         min(f_load) <> max(f_load) AS varies
  FROM snap
  WHERE rn = 1 AND op <> 'delete' AND label IS NOT NULL AND NOT isnan(label)
    AND f_load IS NOT NULL AND NOT isnan(f_load)
  GROUP BY ALL
)
SELECT p.config_id, p.group_name, p.name, coalesce(s.n_rows, 0) AS n_rows,
       CASE WHEN s.n_rows >= 2 AND s.varies THEN s.slope END AS slope,
       CASE WHEN s.n_rows >= 2 AND s.varies THEN s.intercept END AS intercept,
       CASE WHEN s.n_rows >= 2 AND s.varies THEN 'Completed' ELSE 'Failed' END AS status
FROM plan p LEFT JOIN stats s
  ON s.source_path = p.source_path AND s.as_of = p.as_of AND s.model_group = p.group_name
