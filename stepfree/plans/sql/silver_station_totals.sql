-- needs: clean_inputs
-- Total taps per station over the first Silver row of each (day, category).
, silver AS (
  SELECT t.*, a.zdaid, a.zdcid, a.zdaname, a.zdatown, a.zdatype,
         r.accessibility_level_id, r.accessibility_level_name
  FROM clean_taps t
  JOIN clean_areas a ON t.ID_ZDC = a.zdcid
  JOIN clean_ratings r ON a.zdaid = r.stop_point_id
)
, firsts AS (
  SELECT ID_ZDC, NB_VALD FROM silver
  QUALIFY row_number() OVER (PARTITION BY ID_ZDC, JOUR, CATEGORIE_TITRE ORDER BY src_file, src_row) = 1
)
SELECT ID_ZDC, coalesce(sum(NB_VALD), 0.0) AS total_validations FROM firsts GROUP BY ID_ZDC
