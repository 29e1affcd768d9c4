-- Plans of every valid configuration over one run history, version 20260706080000.
-- uses: validate_retrain_configs
WITH c AS (
  SELECT r.config_id, r.data_assets,
         CASE WHEN r.model_name_prefix IS NULL THEN '[a-z,0-9]{2,}'
              ELSE '(' || replace(r.model_name_prefix, ',', '|') || ')' END
           || '_[0-9]{14}_.*' AS pattern
  FROM retrain_configs r JOIN validate_retrain_configs v USING (config_id) WHERE v.valid
), runs AS (SELECT DISTINCT ON (name) * FROM job_runs),
scoped AS (
  SELECT c.config_id, c.data_assets, runs.*, split_part(display_name, '_', 1) AS group_name,
         split_part(display_name, '_', 2) AS stamp
  FROM c JOIN runs ON regexp_full_match(runs.display_name, c.pattern)
   AND coalesce(list_bool_and(list_transform(c.data_assets, lambda b:
         coalesce(starts_with(runs.inputs[b.name], b.value), false))), true)
), t AS (
  SELECT *, row_number() OVER (PARTITION BY config_id, group_name ORDER BY stamp DESC, list_pos, name) AS rn,
         sha256(concat_ws(chr(31), group_name, '20260706080000', '2026-07-06T08:00:00+00:00',
                          CAST(config_id AS VARCHAR))) AS h
  FROM scoped
)
SELECT config_id, group_name, stamp AS training_timestamp, name AS base_name,
       'retrain_' || substr(h, 1, 24) AS name,
       group_name || '_20260706080000_' || substr(h, 59, 6) AS display_name,
       'NotStarted' AS status,
       map_from_entries(list_transform(map_entries(inputs), lambda e: {'key': e.key, 'value':
         coalesce(list_extract(list_transform(list_filter(data_assets, lambda b: b.name = e.key),
                                              lambda b: b.value || ':20260706080000'), 1), e.value)})) AS inputs
FROM t WHERE rn = 1
