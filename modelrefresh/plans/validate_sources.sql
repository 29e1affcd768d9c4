-- Per source: table asset name, and the problems that would make registration reject it.
WITH s AS (
  SELECT *, trim(replace(container_path, '/', '-'), '-') AS slug,
         (source_id IS NULL OR subscription_id IS NULL OR resource_group IS NULL
          OR ml_workspace_name IS NULL OR storage_account_name IS NULL
          OR container_name IS NULL OR container_path IS NULL) AS has_null
  FROM data_sources
), conflict AS (
  SELECT DISTINCT a.source_id
  FROM s a JOIN s b ON a.container_name = b.container_name AND a.slug = b.slug
                   AND a.source_id <> b.source_id AND NOT b.has_null
  WHERE a.container_path IS DISTINCT FROM b.container_path
     OR a.subscription_id IS DISTINCT FROM b.subscription_id
     OR a.resource_group IS DISTINCT FROM b.resource_group
     OR a.ml_workspace_name IS DISTINCT FROM b.ml_workspace_name
), p AS (
  SELECT s.source_id, s.container_name || '-' || s.slug || '-mltable' AS mltable_name,
         list_filter([CASE WHEN s.has_null THEN 'null_field' END,
                      CASE WHEN c.source_id IS NOT NULL THEN 'name_conflict' END],
                     lambda x: x IS NOT NULL) AS problems
  FROM s LEFT JOIN conflict c USING (source_id)
)
SELECT source_id, mltable_name, len(problems) = 0 AS valid, problems FROM p
