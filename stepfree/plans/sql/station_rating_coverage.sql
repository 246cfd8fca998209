-- needs: clean_inputs
-- Per station and wanted area type: areas with a level, with only null levels, or without rating.
, levels AS (
  SELECT stop_point_id AS zdaid, count(accessibility_level_id) AS n_levels
  FROM clean_ratings WHERE stop_point_id IS NOT NULL GROUP BY stop_point_id
),
a AS (
  SELECT c.zdcid, c.zdatype, c.zdaid, l.n_levels
  FROM clean_areas c LEFT JOIN levels l ON c.zdaid = l.zdaid
  WHERE c.zdcid IS NOT NULL
)
SELECT zdcid, zdatype, count(DISTINCT zdaid) AS n_areas,
       count(DISTINCT zdaid) FILTER (WHERE n_levels > 0) AS n_with_level,
       count(DISTINCT zdaid) FILTER (WHERE n_levels = 0) AS n_null_level_only,
       count(DISTINCT zdaid) FILTER (WHERE n_levels IS NULL) AS n_unrated
FROM a GROUP BY zdcid, zdatype
