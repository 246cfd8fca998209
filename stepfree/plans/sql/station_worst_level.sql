-- needs: clean_inputs
-- Worst rated level per Silver station with that area's fields.
, silver AS (
  SELECT t.*, a.zdaid, a.zdcid, a.zdaname, a.zdatown, a.zdatype,
         r.accessibility_level_id, r.accessibility_level_name
  FROM clean_taps t
  JOIN clean_areas a ON t.ID_ZDC = a.zdcid
  JOIN clean_ratings r ON a.zdaid = r.stop_point_id
)
SELECT ID_ZDC, accessibility_level_id AS score_pmr, zdaid, accessibility_level_name AS score_pmr_label,
       zdaname, zdatown, zdatype
FROM silver WHERE accessibility_level_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ID_ZDC ORDER BY accessibility_level_id, zdaid,
        accessibility_level_name NULLS FIRST, zdaname NULLS FIRST, zdatown NULLS FIRST, zdatype NULLS FIRST) = 1
