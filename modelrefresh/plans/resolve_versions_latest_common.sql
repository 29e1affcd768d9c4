-- Each watched asset's rows at the newest 14-digit version all watched assets share.
WITH b(slot, name) AS (VALUES ('training_data', 'fleet-lake-wear-daily-mltable'),
                         ('validation_data', 'fleet-lake-wear-daily-uri')),
v AS (
  SELECT max(version) AS version FROM (
    SELECT version FROM asset_versions
    WHERE regexp_full_match(version, '[0-9]{14}') AND name IN (SELECT name FROM b)
    GROUP BY version HAVING count(DISTINCT name) = (SELECT count(DISTINCT name) FROM b))
), r AS (SELECT DISTINCT * FROM asset_versions)
SELECT b.slot, b.name, r.version, r.kind, r.source_path, r.as_of
FROM b JOIN r USING (name) JOIN v USING (version)
