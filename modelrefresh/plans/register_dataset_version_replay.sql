-- A replayed registration leaves the catalog of one registration.
-- uses: register_dataset_version
SELECT * FROM register_dataset_version
