-- Live entities, groups and labelled entities of every table asset version's snapshot.
WITH keys AS (
  SELECT DISTINCT name, version, source_path, as_of FROM asset_versions
  WHERE kind = 'mltable' AND as_of IS NOT NULL
), pins AS (SELECT DISTINCT source_path, as_of FROM keys
), src AS (SELECT source_id, container_name || '/' || container_path AS path FROM data_sources
), c AS (
  SELECT p.source_path, p.as_of, f.entity_id, f.op, f.model_group, f.label,
         row_number() OVER (PARTITION BY p.source_path, p.as_of, f.entity_id
                            ORDER BY f.commit_ts DESC, f.commit_seq DESC) AS rn
  FROM pins p JOIN src ON src.path = p.source_path
  JOIN feature_log f ON f.source_id = src.source_id AND f.commit_ts <= p.as_of
), cnt AS (
  SELECT source_path, as_of, count(*) AS n_rows, count(DISTINCT model_group) AS n_groups,
         count(label) AS n_labelled
  FROM c WHERE rn = 1 AND op <> 'delete' GROUP BY ALL
)
SELECT k.name, k.version, k.source_path, k.as_of, coalesce(n_rows, 0) AS n_rows,
       coalesce(n_groups, 0) AS n_groups, coalesce(n_labelled, 0) AS n_labelled
FROM keys k LEFT JOIN cnt USING (source_path, as_of)
