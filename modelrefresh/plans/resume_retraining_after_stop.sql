-- A retraining restarted after stops ends as one uninterrupted retraining.
-- uses: retrain_models
SELECT * FROM retrain_models
