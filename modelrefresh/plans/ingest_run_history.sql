-- One row per listed run, all columns as stored.
SELECT DISTINCT ON (name) * FROM job_runs
