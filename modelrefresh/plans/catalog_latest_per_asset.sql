-- Every asset's rows at its greatest 14-digit version, with its count of versions.
WITH cat AS (SELECT DISTINCT * FROM asset_versions),
l AS (SELECT name,
             max(version) FILTER (WHERE regexp_full_match(version, '[0-9]{14}')) AS version,
             count(DISTINCT version) AS n_versions
      FROM cat GROUP BY name)
SELECT c.name, c.version, c.kind, c.source_path, c.as_of, c.registered_at, l.n_versions
FROM cat c JOIN l USING (name, version)
