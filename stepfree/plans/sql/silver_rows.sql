-- needs: clean_inputs
-- Clean tap rows joined to every rated, wanted-type area of their station.
SELECT t.src_file, t.src_row, t.JOUR, t.CODE_STIF_RES, t.CODE_STIF_ARRET, t.CATEGORIE_TITRE, t.NB_VALD, t.ID_ZDC,
       a.zdaid, a.zdcid, a.zdaname, a.zdatown, a.zdatype,
       r.stop_point_id, r.accessibility_level_id, r.accessibility_level_name
FROM clean_taps t
JOIN clean_areas a ON t.ID_ZDC = a.zdcid
JOIN clean_ratings r ON a.zdaid = r.stop_point_id
