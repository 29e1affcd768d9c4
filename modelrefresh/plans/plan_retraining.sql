-- New runs retraining each group's newest in-scope template on version 20260706080000.
WITH runs AS (SELECT DISTINCT ON (name) * FROM job_runs),
scoped AS (
  SELECT *, split_part(display_name, '_', 1) AS group_name, split_part(display_name, '_', 2) AS stamp
  FROM runs WHERE regexp_full_match(display_name, '[a-z,0-9]{2,}_[0-9]{14}_.*') AND starts_with(inputs['training_data'], 'azureml:fleet-lake-wear-daily-mltable')
    AND starts_with(inputs['validation_data'], 'azureml:fleet-lake-wear-daily-uri')
), t AS (
  SELECT *, row_number() OVER (PARTITION BY group_name ORDER BY stamp DESC, list_pos, name) AS rn,
         sha256(concat_ws(chr(31), group_name, '20260706080000', '2026-07-06T08:00:00+00:00', '')) AS h
  FROM scoped
)
SELECT group_name, stamp AS training_timestamp, name AS base_name,
       'retrain_' || substr(h, 1, 24) AS name,
       group_name || '_20260706080000_' || substr(h, 59, 6) AS display_name,
       'NotStarted' AS status,
       map_from_entries(list_transform(map_entries(inputs), lambda e: {'key': e.key, 'value':
         CASE e.key WHEN 'training_data' THEN 'azureml:fleet-lake-wear-daily-mltable:' || '20260706080000'
                    WHEN 'validation_data' THEN 'azureml:fleet-lake-wear-daily-uri:' || '20260706080000'
                    ELSE e.value END})) AS inputs
FROM t WHERE rn = 1
