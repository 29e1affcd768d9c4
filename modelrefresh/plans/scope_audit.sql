-- Why each run is or is not in scope of the default retraining.
WITH runs AS (SELECT DISTINCT ON (name) * FROM job_runs),
a AS (
  SELECT name, coalesce(regexp_full_match(display_name, '[a-z,0-9]{2,}_[0-9]{14}_.*'), false) AS name_ok, display_name,
         list_sort(list_filter([CASE WHEN inputs['training_data'] IS NULL THEN 'training_data' END,
                                CASE WHEN inputs['validation_data'] IS NULL THEN 'validation_data' END],
                               lambda x: x IS NOT NULL)) AS missing_slots,
         list_sort(list_filter([CASE WHEN NOT starts_with(inputs['training_data'], 'azureml:fleet-lake-wear-daily-mltable') THEN 'training_data' END,
                                CASE WHEN NOT starts_with(inputs['validation_data'], 'azureml:fleet-lake-wear-daily-uri') THEN 'validation_data' END],
                               lambda x: x IS NOT NULL)) AS wrong_prefix
  FROM runs
)
SELECT name, name_ok, missing_slots, wrong_prefix,
       name_ok AND len(missing_slots) = 0 AND len(wrong_prefix) = 0 AS in_scope,
       CASE WHEN name_ok THEN split_part(display_name, '_', 1) END AS group_name
FROM a
