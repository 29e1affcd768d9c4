-- Each named group's newest run and its run count.
WITH runs AS (SELECT DISTINCT ON (name) * FROM job_runs),
named AS (
  SELECT *, split_part(display_name, '_', 1) AS group_name, split_part(display_name, '_', 2) AS stamp
  FROM runs WHERE regexp_full_match(display_name, '[a-z,0-9]{2,}_[0-9]{14}_.*')
), t AS (
  SELECT *, row_number() OVER (PARTITION BY group_name ORDER BY stamp DESC, list_pos, name) AS rn,
         count(*) OVER (PARTITION BY group_name) AS n_runs
  FROM named
)
SELECT group_name, name, stamp AS training_timestamp, list_pos, status, n_runs FROM t WHERE rn = 1
