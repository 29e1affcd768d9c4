-- The table and folder asset rows a registration at 2026-07-06 08:00 UTC derives from each clean source.
WITH s AS (
  SELECT *, trim(replace(container_path, '/', '-'), '-') AS slug,
         replace(container_name, '-', '_') AS ds
  FROM data_sources
  WHERE source_id IS NOT NULL AND subscription_id IS NOT NULL AND resource_group IS NOT NULL
    AND ml_workspace_name IS NOT NULL AND storage_account_name IS NOT NULL
    AND container_name IS NOT NULL AND container_path IS NOT NULL
), rows AS (
  SELECT s.*, k.kind FROM s CROSS JOIN (VALUES ('mltable'), ('uri_folder')) k(kind)
)
SELECT source_id,
       container_name || '-' || slug || CASE kind WHEN 'mltable' THEN '-mltable' ELSE '-uri' END AS name,
       '20260706080000' AS version, kind, ds AS datastore,
       container_name || '/' || container_path AS source_path,
       'azureml://subscriptions/' || subscription_id || '/resourcegroups/' || resource_group
         || '/workspaces/' || ml_workspace_name || '/datastores/' || ds || '/paths/'
         || container_path AS uri,
       CASE kind WHEN 'mltable' THEN TIMESTAMPTZ '2026-07-06 08:00:00+00' END AS as_of,
       TIMESTAMPTZ '2026-07-06 08:00:00+00' AS registered_at
FROM rows
