-- Templates of the default plan and whether they already read the newest common version.
-- uses: resolve_versions_latest_common
WITH v AS (SELECT DISTINCT version FROM resolve_versions_latest_common),
runs AS (SELECT DISTINCT ON (name) * FROM job_runs),
scoped AS (
  SELECT *, split_part(display_name, '_', 1) AS group_name, split_part(display_name, '_', 2) AS stamp
  FROM runs
  WHERE regexp_matches(display_name, '^[a-z,0-9]{2,}_[0-9]{14}_.*$')
    AND starts_with(inputs['training_data'], 'azureml:fleet-lake-wear-daily-mltable')
    AND starts_with(inputs['validation_data'], 'azureml:fleet-lake-wear-daily-uri')
), t AS (
  SELECT *, row_number() OVER (PARTITION BY group_name ORDER BY stamp DESC, list_pos, name) AS rn
  FROM scoped
)
SELECT group_name, name AS base_name, stamp AS training_timestamp,
       coalesce(inputs['training_data'] = 'azureml:fleet-lake-wear-daily-mltable:' || v.version, false)
       AND coalesce(inputs['validation_data'] = 'azureml:fleet-lake-wear-daily-uri:' || v.version, false)
       AS current
FROM t CROSS JOIN v WHERE rn = 1
