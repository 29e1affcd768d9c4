-- The watched training asset at its newest common version, snapshot at its pin.
-- uses: resolve_versions_latest_common
WITH a AS (
  SELECT DISTINCT source_path, as_of FROM resolve_versions_latest_common
  WHERE slot = 'training_data' AND kind = 'mltable'
), r AS (
  SELECT f.*, row_number() OVER (PARTITION BY f.entity_id
                                 ORDER BY f.commit_ts DESC, f.commit_seq DESC) AS rn
  FROM feature_log f
  JOIN data_sources d ON d.source_id = f.source_id
  JOIN a ON d.container_name || '/' || d.container_path = a.source_path
  WHERE f.commit_ts <= a.as_of
)
SELECT entity_id, source_id, model_group, commit_ts, commit_seq, event_time,
       f_temp, f_load, f_speed, f_vib, label
FROM r WHERE rn = 1 AND op <> 'delete'
