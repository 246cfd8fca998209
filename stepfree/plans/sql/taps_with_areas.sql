-- needs: clean_inputs
-- Clean tap rows repeated once per wanted-type area of their station.
SELECT t.src_file, t.src_row, t.JOUR, t.CATEGORIE_TITRE, t.CODE_STIF_ARRET, t.NB_VALD, t.ID_ZDC,
       a.zdaid, a.zdcid, a.zdaname, a.zdatown, a.zdatype
FROM clean_taps t JOIN clean_areas a ON t.ID_ZDC = a.zdcid
