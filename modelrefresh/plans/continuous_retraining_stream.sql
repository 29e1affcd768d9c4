-- The fit of every group over the training table as all changes leave it.
WITH newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY commit_ts DESC, commit_seq DESC) AS rn FROM feature_log)
  WHERE rn = 1 AND op <> 'delete' AND model_group IS NOT NULL
), fits AS (
  SELECT model_group, count(*) AS n, regr_slope(label, f_load) AS slope, regr_intercept(label, f_load) AS intercept,
         min(f_load) <> max(f_load) AS ok
  FROM newest WHERE label IS NOT NULL AND NOT isnan(label) AND f_load IS NOT NULL AND NOT isnan(f_load) GROUP BY model_group
)
SELECT g.model_group, coalesce(n, 0) AS n_rows, CASE WHEN ok THEN slope END AS slope, CASE WHEN ok THEN intercept END AS intercept,
       CASE WHEN ok THEN 'Completed' ELSE 'Failed' END AS status
FROM (SELECT DISTINCT model_group FROM newest) g LEFT JOIN fits f ON f.model_group = g.model_group
