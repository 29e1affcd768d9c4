-- Two days after the refresh: its version, and its new runs as templates unless a listed run has a greater stamp.
-- uses: refresh_and_retrain
WITH newest AS (
  SELECT greatest('20260706080000', coalesce(max(version), '')) AS version FROM (
    SELECT version FROM asset_versions
    WHERE name IN ('fleet-lake-wear-daily-mltable', 'fleet-lake-wear-daily-uri') AND regexp_full_match(version, '[0-9]{14}')
    GROUP BY version HAVING count(DISTINCT name) = 2)
)
SELECT r.group_name, n.version,
       CASE WHEN r.training_timestamp > '20260706080000' THEN r.training_timestamp ELSE '20260706080000' END AS training_timestamp,
       r.training_timestamp <= '20260706080000' AS from_new_run, r.n_rows, r.slope, r.intercept, r.status
FROM refresh_and_retrain r, newest n
