-- Size and health of each named group's run history.
WITH runs AS (SELECT DISTINCT ON (name) * FROM job_runs),
named AS (
  SELECT *, split_part(display_name, '_', 1) AS group_name, split_part(display_name, '_', 2) AS stamp
  FROM runs WHERE regexp_full_match(display_name, '[a-z,0-9]{2,}_[0-9]{14}_.*')
), t AS (
  SELECT *, row_number() OVER (PARTITION BY group_name ORDER BY stamp DESC, list_pos, name) AS rn
  FROM named
)
SELECT group_name, count(*) AS n_runs, count(*) FILTER (WHERE status = 'Completed') AS n_completed,
       count(*) FILTER (WHERE status = 'Failed') AS n_failed, min(stamp) AS first_stamp,
       max(stamp) AS last_stamp, max(status) FILTER (WHERE rn = 1) AS template_status
FROM t GROUP BY group_name
