-- needs: clean_inputs
-- Stations with wanted-type areas and traffic but no rated level.
, areas AS (SELECT * FROM clean_areas WHERE zdcid IS NOT NULL),
rated_any AS (SELECT DISTINCT stop_point_id AS zdaid FROM clean_ratings WHERE stop_point_id IS NOT NULL),
rated_level AS (SELECT DISTINCT stop_point_id AS zdaid FROM clean_ratings
                WHERE stop_point_id IS NOT NULL AND accessibility_level_id IS NOT NULL),
per_station AS (
  SELECT a.zdcid AS ID_ZDC, count(DISTINCT a.zdaid) AS n_areas,
         count(DISTINCT a.zdaid) FILTER (WHERE a.zdaid IN (SELECT zdaid FROM rated_any)) AS n_rated,
         bool_or(a.zdaid IN (SELECT zdaid FROM rated_level)) AS has_level
  FROM areas a GROUP BY a.zdcid
),
firsts AS (
  SELECT ID_ZDC, NB_VALD FROM clean_taps
  QUALIFY row_number() OVER (PARTITION BY ID_ZDC, JOUR, CATEGORIE_TITRE ORDER BY src_file, src_row) = 1
),
totals AS (SELECT ID_ZDC, coalesce(sum(NB_VALD), 0.0) AS total_validations FROM firsts GROUP BY ID_ZDC)
SELECT t.ID_ZDC, t.total_validations, p.n_areas, p.n_rated
FROM totals t JOIN per_station p ON t.ID_ZDC = p.ID_ZDC
WHERE NOT p.has_level
