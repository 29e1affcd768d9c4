-- (base, version) pairs where only one of the table and folder assets exists.
WITH e AS (
  SELECT DISTINCT
    CASE WHEN ends_with(name, '-mltable') THEN left(name, length(name) - 8)
         ELSE left(name, length(name) - 4) END AS base,
    version,
    CASE WHEN ends_with(name, '-mltable') THEN 'mltable' ELSE 'uri' END AS ending
  FROM asset_versions WHERE ends_with(name, '-mltable') OR ends_with(name, '-uri')
)
SELECT base, version, CASE WHEN min(ending) = 'mltable' THEN 'uri' ELSE 'mltable' END AS missing
FROM e GROUP BY base, version HAVING count(*) = 1
