-- Asset names with more than one source path.
WITH cat AS (SELECT DISTINCT * FROM asset_versions),
pv AS (SELECT name, version, count(DISTINCT source_path) AS np FROM cat GROUP BY ALL),
sh AS (SELECT name, count(*) AS n_versions, count(*) FILTER (WHERE np >= 2) AS shared_versions
       FROM pv GROUP BY ALL),
p AS (SELECT name, count(DISTINCT source_path) AS n_paths,
             list_sort(list(DISTINCT source_path)) AS paths
      FROM cat GROUP BY ALL HAVING count(DISTINCT source_path) >= 2)
SELECT p.name, p.n_paths, p.paths, sh.n_versions, sh.shared_versions FROM p JOIN sh USING (name)
