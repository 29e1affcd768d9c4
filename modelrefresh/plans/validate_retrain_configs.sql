-- Parsed wait settings of each configuration and whether it can be run.
WITH p AS (
  SELECT *,
    TRY_CAST(regexp_extract(refresh_timeout, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS timeout_s,
    TRY_CAST(regexp_extract(refresh_delay, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS delay_s
  FROM retrain_configs
)
SELECT config_id, timeout_s, delay_s, CAST(coalesce(len(data_assets), 0) AS INTEGER) AS n_bindings,
  coalesce(data_assets IS NOT NULL
    AND coalesce(list_bool_and(list_transform(data_assets, lambda e: e.name IS NOT NULL AND e.value IS NOT NULL)), true)
    AND len(list_distinct(list_transform(data_assets, lambda e: e.name))) = len(data_assets)
    AND timeout_s >= 0 AND delay_s > 0
    AND (model_name_prefix IS NULL OR NOT contains(model_name_prefix, '_')), false) AS valid
FROM p
