-- Stop areas linked by a shared (name, town) key and station id text, grouped transitively;
-- each area id gets the smallest id of its group.
WITH RECURSIVE keyed AS (
  SELECT DISTINCT zdaid,
         lower(trim(nfc_normalize(zdaname))) AS k_name,
         lower(trim(nfc_normalize(zdatown))) AS k_town,
         regexp_replace(zdcid, '\.0$', '') AS k_station
  FROM stop_areas
  WHERE zdaname IS NOT NULL AND zdatown IS NOT NULL AND zdcid IS NOT NULL
),
edges AS (
  SELECT DISTINCT a.zdaid AS src, b.zdaid AS dst
  FROM keyed a JOIN keyed b
    ON a.k_name = b.k_name AND a.k_town = b.k_town AND a.k_station = b.k_station
),
reach(src, dst) AS (
  SELECT zdaid, zdaid FROM (SELECT DISTINCT zdaid FROM stop_areas)
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src
),
clusters AS (SELECT src AS zdaid, min(dst) AS cluster_id FROM reach GROUP BY src)
SELECT zdaid, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM clusters
