-- Fit of every planned group on the newest common version of the watched training asset.
-- uses: retrain_models
SELECT name, group_name, n_rows, slope, intercept, status FROM retrain_models
