-- needs: clean_inputs
-- First Silver row per (station, day, category) by source position.
, silver AS (
  SELECT t.*, a.zdaid, a.zdcid, a.zdaname, a.zdatown, a.zdatype,
         r.accessibility_level_id, r.accessibility_level_name
  FROM clean_taps t
  JOIN clean_areas a ON t.ID_ZDC = a.zdcid
  JOIN clean_ratings r ON a.zdaid = r.stop_point_id
)
SELECT ID_ZDC, JOUR, CATEGORIE_TITRE, src_file, src_row, CODE_STIF_ARRET, NB_VALD
FROM silver
QUALIFY row_number() OVER (PARTITION BY ID_ZDC, JOUR, CATEGORIE_TITRE ORDER BY src_file, src_row) = 1
