-- The catalog after registering every clean source at 2026-07-06 08:00 UTC (upsert by name and version).
-- uses: describe_assets
WITH new AS (
  SELECT DISTINCT name, version, kind, datastore, source_path, uri, as_of, registered_at
  FROM describe_assets
), accepted AS (
  SELECT * FROM new WHERE (name, version) IN (
    SELECT (name, version) FROM new GROUP BY name, version HAVING count(*) = 1)
), old AS (
  SELECT DISTINCT * FROM asset_versions
)
SELECT * FROM old o
WHERE NOT EXISTS (SELECT 1 FROM accepted a WHERE a.name = o.name AND a.version = o.version)
UNION ALL
SELECT * FROM accepted
