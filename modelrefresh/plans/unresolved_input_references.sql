-- Run inputs referring to an asset name and version the catalog lacks.
WITH runs AS (SELECT DISTINCT ON (name) * FROM job_runs),
entries AS (SELECT name AS run, display_name, unnest(map_entries(inputs)) AS e FROM runs),
refs AS (
  SELECT run, display_name, e.key AS slot, substr(e.value, 9) AS body FROM entries
  WHERE starts_with(e.value, 'azureml:') AND NOT starts_with(e.value, 'azureml://')
    AND contains(substr(e.value, 9), ':')
), x AS (
  SELECT run, display_name, slot, regexp_extract(body, '(?s)^(.*):[^:]*$', 1) AS asset_name,
         regexp_extract(body, '(?s):([^:]*)$', 1) AS version
  FROM refs
), known AS (SELECT DISTINCT name AS asset_name, version FROM asset_versions)
SELECT DISTINCT run AS name, slot, asset_name, version FROM x ANTI JOIN known USING (asset_name, version)
