-- Changes that some pin shows as a key's last, that follow the newest pin, or whose path has no pin.
WITH log AS (
  SELECT DISTINCT ON (f.commit_seq) f.*, d.container_name || '/' || d.container_path AS path
  FROM feature_log f LEFT JOIN data_sources d ON d.source_id = f.source_id
), pins AS (
  SELECT DISTINCT source_path AS path, as_of FROM asset_versions WHERE kind = 'mltable' AND as_of IS NOT NULL
), successor AS (
  SELECT *, lead(commit_ts) OVER (PARTITION BY path, entity_id ORDER BY commit_ts, commit_seq) AS replaced_at
  FROM log
)
SELECT entity_id, source_id, model_group, op, commit_ts, commit_seq, event_time, f_temp, f_load, f_speed, f_vib, label
FROM successor s
WHERE s.commit_ts > coalesce((SELECT max(as_of) FROM pins p WHERE p.path = s.path), TIMESTAMPTZ '1900-01-01 00:00:00+00')
   OR EXISTS (SELECT 1 FROM pins p WHERE p.path = s.path AND p.as_of >= s.commit_ts
              AND (s.replaced_at IS NULL OR p.as_of < s.replaced_at))
