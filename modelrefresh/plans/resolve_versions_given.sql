-- Each watched asset's rows at version '2', or one row of nulls when it lacks it.
WITH b(slot, name) AS (VALUES ('training_data', 'fleet-lake-wear-daily-mltable'),
                         ('validation_data', 'fleet-lake-wear-daily-uri')),
r AS (SELECT DISTINCT * FROM asset_versions)
SELECT b.slot, b.name, '2' AS version, r.kind, r.source_path, r.as_of
FROM b LEFT JOIN r ON r.name = b.name AND r.version = '2'
