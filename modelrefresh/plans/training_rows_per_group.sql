-- Entities per model group in the watched training asset's newest common version.
-- uses: read_table_asset
SELECT model_group, count(*) AS n_rows,
       count(*) FILTER (WHERE label IS NOT NULL AND NOT isnan(label)
                        AND f_load IS NOT NULL AND NOT isnan(f_load)) AS n_usable,
       count(*) / (SELECT count(*) FROM read_table_asset) AS share
FROM read_table_asset GROUP BY model_group
