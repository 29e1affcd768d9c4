-- The training table at 2026-04-01 00:00 UTC: last change per entity, deletes removed.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY commit_ts DESC, commit_seq DESC) AS rn
  FROM feature_log WHERE commit_ts <= TIMESTAMPTZ '2026-04-01 00:00:00+00'
)
SELECT entity_id, source_id, model_group, op, commit_ts, commit_seq, event_time,
       f_temp, f_load, f_speed, f_vib, label
FROM r WHERE rn = 1 AND op <> 'delete'
