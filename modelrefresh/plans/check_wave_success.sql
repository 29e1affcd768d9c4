-- The error each wave's outcome ends the retraining job with, 'ok' for none.
-- uses: wave_outcomes
SELECT wave_id,
       CASE outcome WHEN 'Succeeded' THEN 'ok' WHEN 'Failed' THEN 'Some jobs failed.'
                    ELSE 'Timeout reached' END AS verdict
FROM wave_outcomes
