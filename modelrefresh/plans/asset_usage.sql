-- Asset versions referenced by runs: distinct runs, distinct named groups, and catalog presence.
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
SELECT asset_name AS name, version, count(DISTINCT run) AS n_runs,
       count(DISTINCT CASE WHEN regexp_matches(display_name, '^[a-z,0-9]{2,}_[0-9]{14}_.*$')
                           THEN split_part(display_name, '_', 1) END) AS n_groups,
       bool_or(k.asset_name IS NOT NULL) AS in_catalog
FROM x LEFT JOIN known k USING (asset_name, version)
GROUP BY ALL
