-- Entities added, removed or changed between two versions of the watched training asset.
WITH av AS (
  SELECT * FROM asset_versions
  WHERE name = 'fleet-lake-wear-daily-mltable' AND kind = 'mltable'
    AND regexp_full_match(version, '[0-9]{14}')
), v AS (
  SELECT max(version) FILTER (WHERE version <= '20260401000000') AS old, max(version) AS new FROM av
), pins AS (
  SELECT DISTINCT 'old' AS side, source_path, as_of FROM av, v WHERE av.version = v.old
  UNION ALL
  SELECT DISTINCT 'new' AS side, source_path, as_of FROM av, v WHERE av.version = v.new
), r AS (
  SELECT p.side, f.*, row_number() OVER (PARTITION BY p.side, f.entity_id
                                         ORDER BY f.commit_ts DESC, f.commit_seq DESC) AS rn
  FROM feature_log f
  JOIN data_sources d ON d.source_id = f.source_id
  JOIN pins p ON d.container_name || '/' || d.container_path = p.source_path
  WHERE f.commit_ts <= p.as_of
), o AS (SELECT * FROM r WHERE side = 'old' AND rn = 1 AND op <> 'delete'
), n AS (SELECT * FROM r WHERE side = 'new' AND rn = 1 AND op <> 'delete')
SELECT coalesce(o.entity_id, n.entity_id) AS entity_id,
       CASE WHEN o.entity_id IS NULL THEN 'added' WHEN n.entity_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change
FROM o FULL JOIN n ON o.entity_id = n.entity_id
WHERE o.entity_id IS NULL OR n.entity_id IS NULL
   OR o.model_group IS DISTINCT FROM n.model_group OR o.f_temp IS DISTINCT FROM n.f_temp
   OR o.f_load IS DISTINCT FROM n.f_load OR o.f_speed IS DISTINCT FROM n.f_speed
   OR o.f_vib IS DISTINCT FROM n.f_vib OR o.label IS DISTINCT FROM n.label
