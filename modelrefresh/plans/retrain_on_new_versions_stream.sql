-- Every version that all watched assets of a configuration have, and the plan over the runs created by then.
-- uses: validate_retrain_configs
WITH c AS (
  SELECT r.config_id, r.data_assets,
         list_distinct(list_transform(r.data_assets, lambda b: regexp_replace(b.value, '^azureml:', ''))) AS names,
         CASE WHEN r.model_name_prefix IS NULL THEN '[a-z,0-9]{2,}'
              ELSE '(' || replace(r.model_name_prefix, ',', '|') || ')' END
           || '_[0-9]{14}_.*' AS pattern
  FROM retrain_configs r JOIN validate_retrain_configs v USING (config_id) WHERE v.valid AND len(r.data_assets) > 0
), triggers AS (
  SELECT c.config_id, a.version, try_strptime(a.version, '%Y%m%d%H%M%S') AT TIME ZONE 'UTC' AS at
  FROM c JOIN asset_versions a ON list_contains(c.names, a.name)
  WHERE regexp_full_match(a.version, '[0-9]{14}') AND try_strptime(a.version, '%Y%m%d%H%M%S') IS NOT NULL
  GROUP BY c.config_id, a.version, len(c.names) HAVING count(DISTINCT a.name) = len(c.names)
), runs AS (SELECT DISTINCT ON (name) * FROM job_runs),
scoped AS (
  SELECT c.config_id, c.data_assets, runs.*, split_part(display_name, '_', 1) AS group_name, split_part(display_name, '_', 2) AS stamp
  FROM c JOIN runs ON regexp_full_match(runs.display_name, c.pattern)
   AND coalesce(list_bool_and(list_transform(c.data_assets, lambda b: coalesce(starts_with(runs.inputs[b.name], b.value), false))), true)
), t AS (
  SELECT s.*, g.version,
         row_number() OVER (PARTITION BY s.config_id, g.version, group_name ORDER BY stamp DESC, list_pos, name) AS rn,
         sha256(concat_ws(chr(31), group_name, g.version, strftime(g.at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S+00:00'),
                          CAST(s.config_id AS VARCHAR))) AS h
  FROM scoped s JOIN triggers g ON g.config_id = s.config_id AND s.created_at <= g.at
)
SELECT config_id, version, group_name, stamp AS training_timestamp, name AS base_name, 'retrain_' || substr(h, 1, 24) AS name,
       group_name || '_' || version || '_' || substr(h, 59, 6) AS display_name, 'NotStarted' AS status,
       map_from_entries(list_transform(map_entries(inputs), lambda e: {'key': e.key, 'value':
         coalesce(list_extract(list_transform(list_filter(data_assets, lambda b: b.name = e.key),
                                              lambda b: b.value || ':' || version), 1), e.value)})) AS inputs
FROM t WHERE rn = 1
