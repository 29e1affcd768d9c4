-- Every change-log row of the watched folder asset's sources, read live.
-- uses: resolve_versions_latest_common
WITH a AS (
  SELECT DISTINCT source_path FROM resolve_versions_latest_common
  WHERE slot = 'validation_data' AND kind = 'uri_folder'
)
SELECT f.* FROM feature_log f
JOIN data_sources d ON d.source_id = f.source_id
JOIN a ON d.container_name || '/' || d.container_path = a.source_path
