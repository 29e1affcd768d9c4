-- Per configuration: wave outcomes and settle times (settling poll times the delay).
-- uses: wave_outcomes_by_config
SELECT config_id, count(*) AS n_waves, sum(n_runs) AS n_runs,
       count(*) FILTER (WHERE outcome = 'Succeeded') AS n_succeeded,
       count(*) FILTER (WHERE outcome = 'Failed') AS n_failed,
       count(*) FILTER (WHERE outcome = 'TimedOut') AS n_timed_out,
       count(*) FILTER (WHERE outcome = 'Invalid') AS n_invalid,
       avg(settled_tick * delay_s) AS mean_settle_s, max(settled_tick * delay_s) AS max_settle_s
FROM wave_outcomes_by_config GROUP BY config_id
