-- Each version's fits, and those of the version before, on the changes committed up to the next version.
WITH tables AS (
  SELECT name, version, min(source_path) AS path, min(as_of) AS as_of FROM asset_versions
  WHERE kind = 'mltable' AND regexp_full_match(version, '[0-9]{14}')
  GROUP BY name, version HAVING count(DISTINCT source_path) = 1 AND count(DISTINCT as_of) = 1 AND count(as_of) = count(*)
), ordered AS (
  SELECT *, lead(as_of) OVER w AS next, lag(as_of) OVER w AS before FROM tables WINDOW w AS (PARTITION BY name, path ORDER BY as_of, version)
), changes AS (
  SELECT DISTINCT ON (f.commit_seq) d.container_name || '/' || d.container_path AS path, f.*
  FROM feature_log f JOIN data_sources d USING (source_id)
), live AS (
  SELECT p.path, p.as_of, f.*, row_number() OVER (PARTITION BY p.path, p.as_of, entity_id ORDER BY commit_ts DESC, commit_seq DESC) AS rn
  FROM (SELECT DISTINCT path, as_of FROM tables) p JOIN (SELECT * EXCLUDE (path), path AS log_path FROM changes) f
    ON f.log_path = p.path AND f.commit_ts <= p.as_of
), fits AS (
  SELECT path, as_of, model_group, regr_slope(label, f_load) AS slope, regr_intercept(label, f_load) AS intercept
  FROM live WHERE rn = 1 AND op <> 'delete' AND NOT isnan(label) AND NOT isnan(f_load)
  GROUP BY ALL HAVING min(f_load) <> max(f_load)
)
SELECT o.name, o.version, c.model_group, count(*) AS n_test,
       sqrt(avg((c.label - m.intercept - m.slope * c.f_load) ** 2)) AS rmse,
       sqrt(avg((c.label - b.intercept - b.slope * c.f_load) ** 2)) AS rmse_before
FROM ordered o JOIN changes c ON c.path = o.path AND c.commit_ts > o.as_of AND c.commit_ts <= o.next
LEFT JOIN fits m ON m.path = o.path AND m.as_of = o.as_of AND m.model_group = c.model_group
LEFT JOIN fits b ON b.path = o.path AND b.as_of = o.before AND b.model_group = c.model_group
WHERE c.op <> 'delete' AND c.model_group IS NOT NULL AND NOT isnan(c.label) AND NOT isnan(c.f_load)
GROUP BY ALL
