-- Register at 2026-07-06 08:00 UTC, then plan on 20260706080000 and fit on the snapshot at that pin.
WITH src AS (
  SELECT d.source_id FROM data_sources d
  JOIN data_sources w ON w.container_name = 'fleet-lake' AND w.container_path IS NOT NULL
   AND w.container_name || '-' || trim(replace(w.container_path, '/', '-'), '-') = 'fleet-lake-wear-daily'
   AND d.container_name || '/' || d.container_path = w.container_name || '/' || w.container_path
), snap AS (
  SELECT f.*, row_number() OVER (PARTITION BY f.entity_id ORDER BY f.commit_ts DESC, f.commit_seq DESC) AS rn
  FROM feature_log f WHERE f.source_id IN (SELECT source_id FROM src)
   AND f.commit_ts <= TIMESTAMPTZ '2026-07-06 08:00:00+00'
), rows AS (SELECT * FROM snap WHERE rn = 1 AND op <> 'delete'),
runs AS (SELECT DISTINCT ON (name) * FROM job_runs),
scoped AS (
  SELECT *, split_part(display_name, '_', 1) AS group_name, split_part(display_name, '_', 2) AS stamp
  FROM runs WHERE regexp_full_match(display_name, '[a-z,0-9]{2,}_[0-9]{14}_.*')
    AND starts_with(inputs['training_data'], 'azureml:fleet-lake-wear-daily-mltable')
    AND starts_with(inputs['validation_data'], 'azureml:fleet-lake-wear-daily-uri')
), t AS (
  SELECT scoped.*,
         row_number() OVER (PARTITION BY group_name ORDER BY stamp DESC, list_pos, name) AS rn,
         sha256(concat_ws(chr(31), group_name, '20260706080000', '2026-07-06T08:00:00+00:00', '')) AS h
  FROM scoped
), stats AS (
  SELECT model_group, count(*) AS n_rows, regr_slope(label, f_load) AS slope,
         regr_intercept(label, f_load) AS intercept, min(f_load) <> max(f_load) AS varies
  FROM rows
  WHERE label IS NOT NULL AND NOT isnan(label) AND f_load IS NOT NULL AND NOT isnan(f_load)
  GROUP BY model_group
), fit AS (
  SELECT t.*, coalesce(s.n_rows, 0) AS n_rows, coalesce(s.n_rows >= 2 AND s.varies, false) AS ok,
         s.slope, s.intercept
  FROM t LEFT JOIN stats s ON s.model_group = t.group_name WHERE t.rn = 1
)
SELECT group_name, stamp AS training_timestamp, name AS base_name,
       'retrain_' || substr(h, 1, 24) AS name,
       group_name || '_20260706080000_' || substr(h, 59, 6) AS display_name,
       map_from_entries(list_transform(map_entries(inputs), lambda e: {'key': e.key, 'value':
         CASE e.key WHEN 'training_data' THEN 'azureml:fleet-lake-wear-daily-mltable:20260706080000'
                    WHEN 'validation_data' THEN 'azureml:fleet-lake-wear-daily-uri:20260706080000'
                    ELSE e.value END})) AS inputs,
       n_rows, CASE WHEN ok THEN slope END AS slope, CASE WHEN ok THEN intercept END AS intercept,
       CASE WHEN ok THEN 'Completed' ELSE 'Failed' END AS status
FROM fit
